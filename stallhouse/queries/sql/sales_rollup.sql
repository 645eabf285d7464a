-- uses: gold_order_lines, gold_products, clean_customers
SELECT
    CASE WHEN order_year IS NULL THEN 'total' WHEN category IS NULL THEN 'year'
        WHEN country IS NULL THEN 'category' ELSE 'country' END AS level_name,
    order_year, category, country, sum(total_price) AS total_sales, sum(quantity)::BIGINT AS units,
    count(DISTINCT order_id) AS total_orders
FROM (
    SELECT order_id, order_year, quantity, total_price,
        coalesce(lower(trim(category, ' ')), 'unknown') AS category,
        coalesce(lower(trim(country, ' ')), 'unknown') AS country
    FROM gold_order_lines
    LEFT JOIN gold_products USING (product_id)
    LEFT JOIN clean_customers USING (customer_id)
)
GROUP BY ROLLUP (order_year, category, country)
HAVING count(*) > 0
