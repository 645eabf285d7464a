-- uses: gold_products, gold_order_lines
SELECT p.product_id, p.seller_id, stock,
    CAST(stock * p.unit_price AS DECIMAL(29, 2)) AS stock_value,
    coalesce(sum(quantity), 0)::BIGINT AS units_sold,
    stock * 90 / sum(quantity) AS days_of_cover
FROM gold_products p
LEFT JOIN gold_order_lines l
    ON l.product_id = p.product_id
    AND order_timestamp >= TIMESTAMP '2025-04-02' AND order_timestamp < TIMESTAMP '2025-07-01'
GROUP BY p.product_id, p.seller_id, stock, p.unit_price
