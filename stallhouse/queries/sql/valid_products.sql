-- uses: typed_products
SELECT trim(product_id, ' ') AS product_id, trim(seller_id, ' ') AS seller_id,
    trim(name, ' ') AS name, category, price AS unit_price, stock, load_datetime
FROM typed_products
WHERE reasons = ''
