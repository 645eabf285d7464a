SELECT resource, count(*) AS samples, regr_slope(average, x) AS slope_per_day,
    regr_intercept(average, x) AS fitted_percent,
    CASE WHEN fitted_percent >= 95 THEN 0
        WHEN slope_per_day > 0.000001 THEN (95 - fitted_percent) / slope_per_day
    END AS days_to_limit
FROM (
    SELECT *, (epoch_us(time_generated) - epoch_us(TIMESTAMP '2025-07-01')) / 86400e6 AS x
    FROM metric_samples
    WHERE metric_name = 'storage_percent' AND isfinite(average)
)
GROUP BY resource
HAVING count(DISTINCT time_generated) >= 2
