SELECT
    time_bucket(INTERVAL 15 MINUTE, time_generated - INTERVAL 1 MICROSECOND)
        + INTERVAL 15 MINUTE AS checked_at,
    max(average) AS max_storage, 1 AS severity
FROM metric_samples
WHERE resource ILIKE '%dwh-main%' AND metric_name = 'storage_percent' AND NOT isnan(average)
GROUP BY checked_at
HAVING max_storage > 95
