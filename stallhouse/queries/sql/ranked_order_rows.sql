-- uses: clean_orders, gold_products
-- Valid order rows with their measures, ranked within their order and within their line.
SELECT o.*, p.seller_id,
    CAST(o.quantity * o.unit_price AS DECIMAL(29, 2)) AS total_price,
    CAST(year(order_timestamp) AS INTEGER) AS order_year,
    CAST(month(order_timestamp) AS INTEGER) AS order_month,
    CAST(day(order_timestamp) AS INTEGER) AS order_day,
    row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_datetime DESC, product_id, quantity, o.unit_price, customer_id, status,
            order_timestamp) AS in_order,
    row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY load_datetime DESC, quantity, o.unit_price, customer_id, status,
            order_timestamp) AS in_line
FROM clean_orders o LEFT JOIN gold_products p USING (product_id)
