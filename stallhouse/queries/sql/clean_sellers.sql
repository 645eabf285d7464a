-- uses: valid_sellers
SELECT * EXCLUDE (load_datetime), max(load_datetime) AS last_loaded
FROM valid_sellers
GROUP BY ALL
