-- uses: read_times
-- Bronze clicks with their time read, and the columns that fail validation.
SELECT c.*, t.time,
    concat_ws(',',
        CASE WHEN coalesce(trim(event_id, ' '), '') = '' THEN 'event_id' END,
        CASE WHEN coalesce(trim(session_id, ' '), '') = '' THEN 'session_id' END,
        CASE WHEN (length(rtrim(url, ' ')) BETWEEN 1 AND 1000) IS NOT TRUE THEN 'url' END,
        CASE WHEN (lower(rtrim(event_type, ' ')) IN ('view_page', 'add_to_cart', 'checkout_start'))
            IS NOT TRUE THEN 'event_type' END,
        CASE WHEN t.time IS NULL THEN 'event_timestamp' END) AS reasons
FROM bronze_clickstream c LEFT JOIN read_times t ON t.text = c.event_timestamp
