-- uses: message_events
SELECT stream_name, message_id, enqueued_at, event_time,
    greatest(event_time, enqueued_at - INTERVAL 60 SECOND) AS adjusted_time,
    adjusted_time <> event_time AS was_adjusted
FROM message_events
WHERE event_time IS NOT NULL
