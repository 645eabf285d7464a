-- uses: message_events, message_lines, message_clicks, message_customers
SELECT stream_name, message_id, 'message' AS target, 0 AS item_number, 'unreadable' AS reason
FROM message_events
WHERE doc IS NULL
UNION ALL
SELECT 'orders', message_id, 'orders', item_number, 'too_long' FROM message_lines WHERE NOT fits
UNION ALL
SELECT 'clickstream', message_id, 'clickstream', 0, 'too_long' FROM message_clicks WHERE NOT fits
UNION ALL
SELECT 'orders', message_id, 'customer', 0, if(customer_id IS NULL, 'null_key', 'too_long')
FROM message_customers
WHERE customer_id IS NULL OR NOT fits
