-- uses: message_lines
SELECT order_id, product_id, customer_id, quantity, unit_price, status, order_timestamp,
    load_datetime
FROM message_lines
WHERE fits
