-- uses: ingest_sellers
SELECT trim(seller_id, ' ') AS seller_id, trim(name, ' ') AS name, category,
    lower(status) AS status, load_datetime
FROM ingest_sellers
WHERE trim(seller_id, ' ') <> '' AND trim(name, ' ') <> ''
    AND lower(rtrim(category, ' ')) IN ('electronics', 'home', 'clothing', 'books', 'beauty')
    AND lower(rtrim(status, ' ')) IN ('active', 'pending', 'suspended')
