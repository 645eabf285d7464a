-- uses: message_events
WITH held AS (
    SELECT customer_id, 'bronze_customer' AS source_name, load_datetime AS held_at
    FROM bronze_customer
    UNION ALL
    SELECT customer_id, 'bronze_orders', load_datetime FROM bronze_orders
    UNION ALL
    SELECT user_id, 'bronze_clickstream', load_datetime FROM bronze_clickstream
    UNION ALL
    SELECT customer_id, 'audit_purge', action_date FROM audit_purge
    UNION ALL
    SELECT if(stream_name = 'orders', doc ->> '$.customer.id', doc ->> '$.user_id'),
        if(stream_name = 'orders', 'order_messages', 'click_messages'), enqueued_at
    FROM message_events
), wanted AS (
    SELECT DISTINCT customer_id,
        unnest(['bronze_customer', 'bronze_orders', 'bronze_clickstream', 'audit_purge',
            'order_messages', 'click_messages']) AS source_name
    FROM erasure_requests
    WHERE trim(customer_id, ' ') <> ''
)
SELECT customer_id, source_name, count(held.source_name) AS row_count, min(held_at) AS first_at,
    max(held_at) AS last_at
FROM wanted LEFT JOIN held USING (customer_id, source_name)
GROUP BY ALL
