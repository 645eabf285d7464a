-- uses: scd2_sellers
WITH numbered AS (
    SELECT seller_id, rtrim(status, ' ') AS state, valid_from, valid_to,
        row_number() OVER (PARTITION BY seller_id ORDER BY valid_from)
            - row_number() OVER (PARTITION BY seller_id, state ORDER BY valid_from) AS run
    FROM scd2_sellers
), runs AS (
    SELECT seller_id, min(valid_from) AS spell_start,
        last(valid_to ORDER BY valid_from) AS spell_end, state AS status
    FROM numbered
    GROUP BY seller_id, state, run
)
SELECT *, lag(status) OVER (PARTITION BY seller_id ORDER BY spell_start) AS previous_status,
    CAST(date_diff('day', spell_start, spell_end) AS INTEGER) AS spell_days
FROM runs
