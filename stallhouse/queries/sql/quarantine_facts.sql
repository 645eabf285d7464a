-- uses: typed_orders, typed_clicks
SELECT 'orders' AS table_name, order_id AS row_id, order_timestamp AS raw_timestamp, load_datetime,
    reasons
FROM typed_orders
WHERE reasons <> ''
UNION ALL
SELECT 'clickstream', event_id, event_timestamp, load_datetime, reasons
FROM typed_clicks
WHERE reasons <> ''
