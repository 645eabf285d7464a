-- uses: message_events
SELECT message_id, partition_id, event_time,
    greatest(event_time, max(event_time) OVER arrival - INTERVAL 50 SECOND) AS adjusted_time,
    adjusted_time <> event_time AS was_adjusted
FROM message_events
WHERE stream_name = 'clickstream' AND event_time IS NOT NULL
WINDOW arrival AS (PARTITION BY partition_id ORDER BY enqueued_at, message_id)
