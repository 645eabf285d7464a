-- uses: clean_sellers
SELECT * EXCLUDE (last_loaded)
FROM clean_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id ORDER BY last_loaded DESC, name, category, status) = 1
