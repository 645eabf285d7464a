-- uses: newest_products
SELECT product_id, seller_id, unit_price, stock, stock > 0 AS available, load_datetime AS updated_at
FROM newest_products
