-- uses: message_events
SELECT message_id, partition_id, enqueued_at, doc IS NOT NULL AS readable,
    doc ->> '$.event_id' AS event_id, doc ->> '$.session_id' AS session_id,
    doc ->> '$.user_id' AS user_id, doc ->> '$.url' AS url, doc ->> '$.event_type' AS event_type,
    event_time
FROM message_events
WHERE stream_name = 'clickstream'
