SELECT column_name, raw_value, count(*) AS row_count,
    coalesce(trim(raw_value, ' '), '') <> '' AS is_present, trim(raw_value, ' ') AS trimmed,
    lower(rtrim(raw_value, ' ')) AS compared_as,
    CAST(length(rtrim(raw_value, ' ')) AS INTEGER) AS visible_length
FROM bronze_seller UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (name, category, status))
GROUP BY column_name, raw_value
