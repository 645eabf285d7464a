-- uses: gold_order_lines, gold_products, gold_sellers, gold_clicks, clean_customers
WITH used AS (
    SELECT 'order_product' AS link_name, 'product' AS kind, product_id AS id FROM gold_order_lines
    UNION ALL SELECT 'order_customer', 'customer', customer_id FROM gold_order_lines
    UNION ALL SELECT 'product_seller', 'seller', seller_id FROM gold_products
    UNION ALL SELECT 'click_user', 'customer', user_id FROM gold_clicks
    WHERE trim(user_id, ' ') <> ''
), loaded AS (
    SELECT 'product' AS kind, product_id AS id FROM gold_products
    UNION ALL SELECT 'customer', customer_id FROM clean_customers
    UNION ALL SELECT 'seller', seller_id FROM gold_sellers
), received AS (
    SELECT 'product' AS kind, trim(product_id, ' ') AS id, 'rejected' AS cause FROM bronze_product
    UNION SELECT 'customer', customer_id, 'rejected' FROM bronze_customer
    UNION SELECT 'seller', trim(seller_id, ' '), 'rejected' FROM bronze_seller
)
SELECT link_name, id AS missing_id, count(*) AS row_count, coalesce(cause, 'unknown') AS cause
FROM used ANTI JOIN loaded USING (kind, id) LEFT JOIN received USING (kind, id)
GROUP BY ALL
