-- uses: checked_sellers
SELECT trim(seller_id, ' ') AS seller_id, trim(name, ' ') AS name, category,
    lower(status) AS status, load_datetime
FROM checked_sellers
WHERE reasons = ''
