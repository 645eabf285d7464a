-- uses: message_clicks
SELECT event_id, session_id, user_id, url, event_type, event_timestamp, load_datetime
FROM message_clicks
WHERE fits
