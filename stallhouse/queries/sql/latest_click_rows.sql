-- uses: clean_clicks
SELECT *
FROM clean_clicks
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY load_datetime DESC, session_id, user_id NULLS FIRST, url, event_type,
        event_timestamp) = 1
