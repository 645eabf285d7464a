-- uses: latest_click_rows
SELECT * EXCLUDE (load_datetime), CAST(event_timestamp AS DATE) AS event_date,
    strftime(event_timestamp, '%H:%M:%S.%g') AS event_time
FROM latest_click_rows
