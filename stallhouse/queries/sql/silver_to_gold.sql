-- uses: load_silver_orders, scd2_products, scd2_sellers, gold_customers
SELECT order_id, o.product_id, o.customer_id,
    CAST(quantity * o.unit_price AS DECIMAL(29, 2)) AS total_price,
    CAST(year(order_timestamp) AS INTEGER) AS order_year,
    p.name AS product_name, p.seller_id, s.name AS seller_name, c.country
FROM load_silver_orders o
LEFT JOIN scd2_products p ON p.product_id = o.product_id AND p.is_current
LEFT JOIN scd2_sellers s ON s.seller_id = p.seller_id AND s.is_current
LEFT JOIN gold_customers c ON c.customer_id = o.customer_id
