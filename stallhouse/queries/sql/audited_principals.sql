-- uses: gold_products
SELECT unnest(['sqladmin', 'nobody']) AS principal
UNION
(SELECT seller_id FROM gold_products GROUP BY ALL ORDER BY count(*) DESC, seller_id LIMIT 2)
