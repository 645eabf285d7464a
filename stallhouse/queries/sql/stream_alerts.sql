-- uses: evaluate_alerts
SELECT * FROM evaluate_alerts
