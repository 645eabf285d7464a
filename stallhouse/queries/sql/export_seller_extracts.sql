-- uses: gold_sellers, gold_products, gold_orders
SELECT seller_id, 'orders' AS table_name, count(order_id) AS row_count,
    sum(total_price) AS total_sales
FROM gold_sellers LEFT JOIN gold_orders USING (seller_id)
GROUP BY ALL
UNION ALL
SELECT seller_id, 'product', count(product_id), NULL
FROM gold_sellers LEFT JOIN gold_products USING (seller_id)
GROUP BY ALL
UNION ALL
SELECT seller_id, 'seller', 1, NULL FROM gold_sellers
