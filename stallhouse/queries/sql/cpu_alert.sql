SELECT checked_at, max(average) AS max_cpu, 2 AS severity
FROM (
    SELECT *,
        time_bucket(INTERVAL 10 MINUTE, time_generated - INTERVAL 1 MICROSECOND)
            + INTERVAL 10 MINUTE AS checked_at
    FROM metric_samples
    WHERE resource ILIKE '%dwh-main%' AND metric_name = 'cpu_percent' AND NOT isnan(average)
)
WHERE time_generated > checked_at - INTERVAL 5 MINUTE
GROUP BY checked_at
HAVING max_cpu > 90
