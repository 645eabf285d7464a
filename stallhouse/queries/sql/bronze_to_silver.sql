-- uses: product_days, valid_sellers, clean_customers, clean_orders, clean_clicks
-- Per key: its state as the first run and as the second run sees it. Facts have only one state.
WITH states AS (
    SELECT 'product' AS table_name, product_id AS id, load_date::TIMESTAMP AS loaded, compared
    FROM product_days
    UNION ALL
    SELECT 'seller', seller_id, load_datetime,
        [lower(name), lower(rtrim(category, ' ')), rtrim(status, ' ')]
    FROM valid_sellers
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, load_datetime ORDER BY name, category, status) = 1
    UNION ALL
    SELECT 'customer', customer_id, load_datetime, [] FROM clean_customers
    UNION ALL
    SELECT 'orders', order_id, load_datetime, [] FROM clean_orders
    UNION ALL
    SELECT 'clickstream', event_id, load_datetime, [] FROM clean_clicks
), per_key AS (
    SELECT table_name, arg_max(compared, loaded) FILTER (loaded < TIMESTAMP '2025-01-01') AS early,
        arg_max(compared, loaded) AS late
    FROM states
    GROUP BY table_name, id
), per_table AS (
    SELECT table_name, count(early) AS early_rows, count(*) FILTER (early <> late) AS changed,
        count(late) - count(early) AS added
    FROM (SELECT unnest(['product', 'customer', 'seller', 'orders', 'clickstream']) AS table_name)
    LEFT JOIN per_key USING (table_name)
    GROUP BY ALL
)
SELECT table_name, TIMESTAMP '2025-01-01' AS as_of, early_rows AS rows_inserted,
    0::BIGINT AS rows_closed, early_rows AS row_count
FROM per_table
UNION ALL
SELECT table_name, TIMESTAMP '2025-07-01', changed + added, changed, early_rows + changed + added
FROM per_table
