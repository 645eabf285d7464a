-- uses: gold_order_lines, gold_products
SELECT seller_id,
    CAST(row_number() OVER (PARTITION BY seller_id ORDER BY total_sales DESC, product_id)
        AS INTEGER) AS sales_rank,
    product_id, name, total_sales, units,
    total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY seller_id), 0)::DOUBLE
        AS sales_share
FROM (
    SELECT p.seller_id, product_id, name, sum(total_price) AS total_sales,
        sum(quantity)::BIGINT AS units
    FROM gold_order_lines JOIN gold_products p USING (product_id)
    GROUP BY ALL
)
QUALIFY sales_rank <= 5
