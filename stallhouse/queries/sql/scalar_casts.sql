SELECT column_name, raw_value, count(*) AS row_count,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?\d+ *')
        THEN TRY_CAST(raw_value AS INTEGER) END AS as_integer,
    CASE WHEN regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN TRY_CAST(raw_value AS DECIMAL(18, 2)) END AS as_money
FROM bronze_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (quantity, unit_price))
GROUP BY column_name, raw_value
