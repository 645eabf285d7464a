-- uses: valid_message_lines, gold_products
SELECT seller_id, sum(quantity * l.unit_price) AS total_sales, count(*) AS order_lines,
    count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT * FROM valid_message_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id ORDER BY load_datetime, message_id, item_number) = 1
) l JOIN gold_products USING (product_id)
GROUP BY ALL
