-- uses: clean_products
SELECT * EXCLUDE (last_loaded)
FROM clean_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY last_loaded DESC, name, category, unit_price, stock, seller_id) = 1
