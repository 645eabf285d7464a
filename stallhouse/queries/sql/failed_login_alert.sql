SELECT date_trunc('hour', time_generated) AS hour_start, count(*) AS failures, 2 AS severity
FROM audit_events
WHERE action_name = 'DATABASE AUTHENTICATION FAILED'
GROUP BY hour_start
HAVING failures >= 10
