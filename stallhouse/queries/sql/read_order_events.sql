-- uses: message_events
SELECT message_id, partition_id, enqueued_at, doc IS NOT NULL AS readable,
    doc ->> '$.order_id' AS order_id, doc ->> '$.status' AS status, event_time,
    doc ->> '$.customer.id' AS customer_id,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY'
        THEN CAST(json_array_length(doc, '$.items') AS INTEGER) END AS item_count
FROM message_events
WHERE stream_name = 'orders'
