SELECT order_timestamp AS text FROM bronze_orders
UNION ALL
SELECT event_timestamp FROM bronze_clickstream
