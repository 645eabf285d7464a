-- uses: typed_products, checked_sellers, checked_customers
SELECT *
FROM (
    SELECT 'product' AS table_name, product_id AS row_id, seller_id, load_datetime, reasons
    FROM typed_products
    UNION ALL
    SELECT 'seller', seller_id, seller_id, load_datetime, reasons FROM checked_sellers
    UNION ALL
    SELECT 'customer', customer_id, NULL, load_datetime, reasons FROM checked_customers
)
WHERE reasons <> ''
