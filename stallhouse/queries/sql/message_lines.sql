-- uses: message_events
-- One row per item of an order message: as written, whether bronze can store it, and typed.
SELECT *,
    coalesce(greatest(length(order_id), length(product_id), length(customer_id), length(status)), 0)
        <= 50 AND coalesce(greatest(length(quantity), length(unit_price)), 0) <= 100 AS fits,
    CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
        THEN TRY_CAST(quantity AS INTEGER) END AS units,
    CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN TRY_CAST(unit_price AS DECIMAL(18, 2)) END AS price
FROM (
    SELECT doc ->> '$.order_id' AS order_id, item ->> '$.product_id' AS product_id,
        doc ->> '$.customer.id' AS customer_id, item ->> '$.quantity' AS quantity,
        item ->> '$.unit_price' AS unit_price, doc ->> '$.status' AS status,
        strftime(event_time, '%Y-%m-%dT%H:%M:%S.0000000Z') AS order_timestamp,
        enqueued_at AS load_datetime, message_id, CAST(position AS INTEGER) AS item_number,
        event_time
    FROM (
        SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
        FROM (
            SELECT *, json_extract(doc, '$.items[*]') AS items
            FROM message_events
            WHERE stream_name = 'orders'
        )
    )
)
