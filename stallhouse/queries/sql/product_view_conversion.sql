-- uses: gold_products, product_views, gold_order_lines
SELECT p.product_id, p.seller_id, count(DISTINCT event_id) AS page_views,
    count(DISTINCT viewer) AS viewers, count(DISTINCT customer_id) AS buyers,
    buyers / nullif(viewers, 0) AS conversion_rate
FROM gold_products p
LEFT JOIN product_views v ON v.product_id = p.product_id
LEFT JOIN gold_order_lines l
    ON l.product_id = v.product_id AND customer_id = viewer
    AND order_timestamp BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR
GROUP BY p.product_id, p.seller_id
