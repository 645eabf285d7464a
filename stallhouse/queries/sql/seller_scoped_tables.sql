-- uses: audited_principals, gold_sellers, gold_products, gold_orders
SELECT *
FROM audited_principals
JOIN (
    SELECT 'seller' AS table_name, seller_id AS row_id, seller_id FROM gold_sellers
    UNION ALL
    SELECT 'product', product_id, seller_id FROM gold_products
    UNION ALL
    SELECT 'orders', order_id, seller_id FROM gold_orders
) ON principal = 'sqladmin' OR principal = seller_id
