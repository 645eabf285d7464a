-- uses: clean_clicks
-- An event belongs to the first run that sees any valid row of it.
SELECT * EXCLUDE (load_datetime),
    if(load_datetime < TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01')
        AS silver_load_datetime
FROM clean_clicks
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY silver_load_datetime, load_datetime DESC, session_id, user_id NULLS FIRST, url,
        event_type, event_timestamp) = 1
