-- uses: message_lines
SELECT order_id, product_id, customer_id, units AS quantity, price AS unit_price, status,
    event_time AS order_timestamp, load_datetime, message_id, item_number
FROM message_lines
WHERE fits AND trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> ''
    AND trim(customer_id, ' ') <> '' AND units BETWEEN 1 AND 999 AND price >= 0 AND price < 10000
    AND lower(rtrim(status, ' ')) IN ('placed', 'shipped', 'cancelled', 'returned')
    AND event_time IS NOT NULL
