-- uses: typed_orders, typed_clicks
SELECT customer_id
FROM bronze_customer
ANTI JOIN (
    SELECT customer_id
    FROM (
        SELECT customer_id, order_timestamp AS text, time FROM typed_orders
        UNION ALL
        SELECT user_id, event_timestamp, time FROM typed_clicks
    )
    WHERE time >= TIMESTAMP '2023-01-06' OR (time IS NULL AND trim(text, ' ') <> '')
) USING (customer_id)
