-- uses: ingest_products
SELECT *
FROM (
    SELECT trim(product_id, ' ') AS product_id, trim(seller_id, ' ') AS seller_id,
        trim(name, ' ') AS name, category,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(unit_price AS DECIMAL(18, 2)) END AS unit_price,
        stock, load_datetime
    FROM ingest_products
)
WHERE product_id <> '' AND seller_id <> '' AND name <> ''
    AND lower(rtrim(category, ' ')) IN ('electronics', 'home', 'clothing', 'books', 'beauty')
    AND unit_price BETWEEN 0.01 AND 10000 AND stock BETWEEN 0 AND 9999
