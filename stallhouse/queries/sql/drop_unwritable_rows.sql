-- uses: message_lines, message_customers, message_clicks
SELECT 'orders' AS table_name, count(*) FILTER (fits) AS kept_rows,
    count(*) FILTER (NOT fits) AS dropped_rows
FROM message_lines
UNION ALL
SELECT 'customer', count(customer_id) FILTER (fits), count(*) - count(customer_id) FILTER (fits)
FROM message_customers
UNION ALL
SELECT 'clickstream', count(*) FILTER (fits), count(*) FILTER (NOT fits) FROM message_clicks
