-- uses: clean_orders, clean_clicks
WITH lags AS (
    SELECT table_name, CAST(min(load_datetime) AS DATE) AS load_date,
        epoch_us(min(load_datetime)) - epoch_us(min(time)) AS micros
    FROM (
        SELECT 'orders' AS table_name, order_id AS id, order_timestamp AS time, load_datetime
        FROM clean_orders
        UNION ALL
        SELECT 'clickstream', event_id, event_timestamp, load_datetime FROM clean_clicks
    )
    GROUP BY table_name, id
), days AS (
    SELECT table_name, load_date, count(*) AS events, count(*) FILTER (ms > 60000) AS late_events,
        list(ms ORDER BY ms) AS ascending
    FROM (SELECT *, micros // 1000 - (micros % 1000 < 0)::INTEGER AS ms FROM lags)
    GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(events * 50 + 99) // 100] AS median_ms,
    ascending[(events * 95 + 99) // 100] AS p95_ms, ascending[events] AS max_ms
FROM days
