-- uses: message_events
-- The customer of each readable order message, and whether the values fit into bronze.
SELECT *,
    (length(customer_id) > 50 OR length(name) > 255 OR length(email) > 255 OR length(address) > 500
        OR length(city) > 100 OR length(country) > 100) IS NOT TRUE AS fits
FROM (
    SELECT doc ->> '$.customer.id' AS customer_id, doc ->> '$.customer.name' AS name,
        doc ->> '$.customer.email' AS email, doc ->> '$.customer.address' AS address,
        doc ->> '$.customer.city' AS city, doc ->> '$.customer.country' AS country,
        enqueued_at AS load_datetime, message_id
    FROM message_events
    WHERE stream_name = 'orders' AND doc IS NOT NULL
)
