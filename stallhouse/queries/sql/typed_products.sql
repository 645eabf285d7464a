-- Bronze products with their price read, and the columns that fail validation.
SELECT *,
    concat_ws(',',
        CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'product_id' END,
        CASE WHEN coalesce(trim(seller_id, ' '), '') = '' THEN 'seller_id' END,
        CASE WHEN coalesce(trim(name, ' '), '') = '' THEN 'name' END,
        CASE WHEN (lower(rtrim(category, ' '))
            IN ('electronics', 'home', 'clothing', 'books', 'beauty'))
            IS NOT TRUE THEN 'category' END,
        CASE WHEN (price BETWEEN 0.01 AND 10000) IS NOT TRUE THEN 'unit_price' END,
        CASE WHEN (stock BETWEEN 0 AND 9999) IS NOT TRUE THEN 'stock' END) AS reasons
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(unit_price AS DECIMAL(18, 2)) END AS price
    FROM bronze_product
)
