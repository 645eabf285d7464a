-- uses: message_events
SELECT message_id, partition_id, event_time, late_time,
    greatest(late_time, max(late_time) OVER arrival - INTERVAL 50 SECOND) AS adjusted_time
FROM (
    SELECT *, greatest(event_time, enqueued_at - INTERVAL 60 SECOND) AS late_time
    FROM message_events
    WHERE stream_name = 'clickstream' AND event_time IS NOT NULL
)
WINDOW arrival AS (PARTITION BY partition_id ORDER BY enqueued_at, message_id)
