-- uses: gold_sellers, gold_products, gold_orders
SELECT s.seller_id, s.name AS seller_name, sum(o.total_price) AS total_sales,
    count(DISTINCT o.order_id) AS total_orders, count(DISTINCT o.customer_id) AS unique_customers
FROM gold_sellers s LEFT JOIN gold_orders o USING (seller_id)
GROUP BY ALL
