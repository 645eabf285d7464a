-- uses: cpu_alert, storage_alert, failed_login_alert, table_dropped_alert
SELECT 'cpu' AS rule_name, checked_at AS window_end, max_cpu AS alert_value, severity FROM cpu_alert
UNION ALL
SELECT 'storage', checked_at, max_storage, severity FROM storage_alert
UNION ALL
SELECT 'failed_login', hour_start + INTERVAL 1 HOUR, failures, severity FROM failed_login_alert
UNION ALL
SELECT 'table_dropped', checked_at, count(*), severity FROM table_dropped_alert GROUP BY ALL
