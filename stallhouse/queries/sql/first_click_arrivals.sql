-- uses: message_clicks
SELECT event_id, session_id, user_id, left(url, 1000) AS url, event_type,
    event_time AS event_timestamp, load_datetime AS silver_load_datetime
FROM message_clicks
WHERE fits AND trim(event_id, ' ') <> '' AND trim(session_id, ' ') <> ''
    AND length(rtrim(url, ' ')) BETWEEN 1 AND 1000 AND event_time IS NOT NULL
    AND lower(rtrim(event_type, ' ')) IN ('view_page', 'add_to_cart', 'checkout_start')
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY load_datetime, message_id) = 1
