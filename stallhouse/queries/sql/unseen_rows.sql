-- uses: valid_message_lines, clean_orders
SELECT * EXCLUDE (message_id, item_number)
FROM valid_message_lines ANTI JOIN clean_orders USING (order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_datetime DESC, product_id, quantity, unit_price, customer_id, status,
        order_timestamp) = 1
