-- uses: typed_clicks
SELECT event_id, session_id, user_id, left(url, 1000) AS url, event_type,
    time AS event_timestamp, load_datetime
FROM typed_clicks
WHERE reasons = ''
