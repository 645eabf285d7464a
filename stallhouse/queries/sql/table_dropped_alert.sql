SELECT
    time_bucket(INTERVAL 15 MINUTE, time_generated - INTERVAL 1 MICROSECOND)
        + INTERVAL 15 MINUTE AS checked_at,
    time_generated, statement, 2 AS severity
FROM audit_events
WHERE action_name = 'BATCH COMPLETED' AND starts_with(lower(statement), 'drop table')
