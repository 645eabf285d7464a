-- uses: message_events
-- Each readable click message as written, and whether the values fit into bronze.
SELECT *,
    (length(event_id) > 50 OR length(session_id) > 50 OR length(user_id) > 50
        OR length(event_type) > 100) IS NOT TRUE AS fits
FROM (
    SELECT doc ->> '$.event_id' AS event_id, doc ->> '$.session_id' AS session_id,
        doc ->> '$.user_id' AS user_id, doc ->> '$.url' AS url,
        doc ->> '$.event_type' AS event_type,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S.0000000Z') AS event_timestamp,
        enqueued_at AS load_datetime, message_id, event_time
    FROM message_events
    WHERE stream_name = 'clickstream' AND doc IS NOT NULL
)
