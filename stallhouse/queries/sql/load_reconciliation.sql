-- uses: typed_orders, typed_clicks
SELECT table_name, CAST(load_datetime AS DATE) AS load_date, count(*) AS bronze_rows,
    count(*) FILTER (NOT valid) AS rejected_rows,
    count(*) FILTER (valid AND newest > 1) AS superseded_rows,
    count(*) FILTER (valid AND newest = 1) AS kept_rows
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY table_name, id, valid ORDER BY load_datetime DESC) AS newest
    FROM (
        SELECT 'orders' AS table_name, order_id AS id, load_datetime, reasons = '' AS valid
        FROM typed_orders
        UNION ALL
        SELECT 'clickstream', event_id, load_datetime, reasons = '' FROM typed_clicks
    )
)
GROUP BY ALL
