-- uses: typed_orders
SELECT order_id, product_id, customer_id, units AS quantity, price AS unit_price, status,
    time AS order_timestamp, load_datetime
FROM typed_orders
WHERE reasons = ''
