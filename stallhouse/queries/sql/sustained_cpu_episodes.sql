WITH high AS (
    SELECT resource, date_trunc('minute', time_generated) AS at_minute, max(average) AS peak
    FROM metric_samples
    WHERE metric_name = 'cpu_percent' AND NOT isnan(average) AND average > 90
    GROUP BY ALL
), numbered AS (
    SELECT *,
        at_minute - to_minutes(row_number() OVER (PARTITION BY resource ORDER BY at_minute)) AS run
    FROM high
)
SELECT resource, min(at_minute) AS first_minute, max(at_minute) AS last_minute,
    count(*) AS high_minutes, max(peak) AS max_cpu
FROM numbered
GROUP BY resource, run
HAVING high_minutes >= 5
