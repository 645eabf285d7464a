-- uses: valid_products
SELECT * EXCLUDE (load_datetime), max(load_datetime) AS last_loaded
FROM valid_products
GROUP BY ALL
