-- uses: message_events, feed_elements
WITH orders AS (
    SELECT enqueued_at, doc::JSON AS doc FROM message_events WHERE stream_name = 'orders'
), objects AS (
    SELECT source_name, enqueued_at::DATE AS arrival_date, doc,
        count(*) OVER (PARTITION BY source_name, enqueued_at::DATE) AS of_the_day
    FROM (
        SELECT if(stream_name = 'orders', 'order', 'click') AS source_name, enqueued_at,
            doc::JSON AS doc
        FROM message_events
        UNION ALL
        SELECT 'customer', enqueued_at, doc -> '$.customer' FROM orders
        UNION ALL
        SELECT 'item', enqueued_at, unnest(json_extract(doc, '$.items[*]')) FROM orders
        UNION ALL
        SELECT rtrim(feed, 's'), fetched_at, element
        FROM feed_elements
        WHERE feed IN ('products', 'sellers')
    )
    WHERE json_type(doc) = 'OBJECT'
), fields AS (
    SELECT * EXCLUDE (doc), unnest(json_keys(doc)) AS field_name,
        unnest(json_type(doc, '$.*')) AS found_type
    FROM objects
), counted AS (
    SELECT source_name, arrival_date, field_name,
        CASE WHEN found_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN found_type = 'VARCHAR' THEN 'string' ELSE lower(found_type) END AS json_type,
        count(*) AS object_count, count(*) / max(of_the_day) AS object_share
    FROM fields
    GROUP BY ALL
)
SELECT *, min(arrival_date) OVER (PARTITION BY source_name, field_name, json_type) AS first_seen
FROM counted
