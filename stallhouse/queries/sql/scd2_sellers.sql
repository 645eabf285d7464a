-- uses: valid_sellers
WITH days AS (
    SELECT * EXCLUDE (load_datetime),
        CAST(CAST(load_datetime AS DATE) + 1 AS TIMESTAMP) AS valid_from,
        [lower(name), lower(rtrim(category, ' ')), rtrim(status, ' ')] AS compared
    FROM valid_sellers
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, valid_from ORDER BY load_datetime DESC, name, category, status) = 1
), opened AS (
    SELECT * EXCLUDE (compared)
    FROM days
    QUALIFY compared
        IS DISTINCT FROM lag(compared) OVER (PARTITION BY seller_id ORDER BY valid_from)
)
SELECT md5(seller_id || '|' || valid_from) AS tech_id, *,
    lead(valid_from) OVER (PARTITION BY seller_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM opened
