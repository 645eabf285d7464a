SELECT 'bronze.customer' AS table_name, count(*) AS row_count FROM bronze_customer
UNION ALL SELECT 'bronze.product', count(*) FROM bronze_product
UNION ALL SELECT 'bronze.seller', count(*) FROM bronze_seller
UNION ALL SELECT 'bronze.orders', count(*) FROM bronze_orders
UNION ALL SELECT 'bronze.clickstream', count(*) FROM bronze_clickstream
UNION ALL SELECT 'audit_purge', count(*) FROM audit_purge
UNION ALL
SELECT layer || '.' || unnest(['customer', 'product', 'seller', 'orders', 'clickstream']), 0
FROM (VALUES ('silver'), ('gold')) layers(layer)
