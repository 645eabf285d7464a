-- uses: product_days
SELECT md5(product_id || '|' || valid_from) AS tech_id, *,
    lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * EXCLUDE (load_date, compared), CAST(load_date + 1 AS TIMESTAMP) AS valid_from
    FROM product_days
    QUALIFY compared
        IS DISTINCT FROM lag(compared) OVER (PARTITION BY product_id ORDER BY load_date)
)
