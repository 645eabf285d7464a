-- uses: message_clicks
SELECT * EXCLUDE (event_time, fits) FROM message_clicks
