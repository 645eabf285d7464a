WITH landed AS (
    SELECT 'order_messages' AS table_name, enqueued_at AS landed_at FROM order_messages
    UNION ALL
    SELECT 'click_messages', enqueued_at FROM click_messages
    UNION ALL
    SELECT 'metric_samples', time_generated FROM metric_samples
    UNION ALL
    SELECT 'audit_events', time_generated FROM audit_events
), runs AS (
    SELECT table_name, as_of, as_of - to_days(days) AS cutoff,
        lag(as_of - to_days(days)) OVER (PARTITION BY table_name ORDER BY as_of) AS earlier_cutoff
    FROM (VALUES ('order_messages', 1), ('click_messages', 1), ('metric_samples', 30),
        ('audit_events', 30)) periods (table_name, days),
        (VALUES (TIMESTAMP '2025-07-03 12:00'), (TIMESTAMP '2025-07-27 12:00')) times (as_of)
)
SELECT table_name, as_of,
    count(*) FILTER (landed_at < cutoff AND (landed_at < earlier_cutoff) IS NOT TRUE)
        AS rows_removed,
    count(*) FILTER (landed_at >= cutoff) AS rows_kept,
    min(landed_at) FILTER (landed_at >= cutoff) AS oldest_kept
FROM runs LEFT JOIN landed USING (table_name)
GROUP BY ALL
