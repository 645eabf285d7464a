-- uses: ranked_order_rows
SELECT order_id, product_id, customer_id, quantity, unit_price, status, order_timestamp,
    load_datetime
FROM ranked_order_rows
WHERE in_order = 1
