-- uses: message_customers
SELECT request_id, customer_id, finding,
    CASE WHEN finding = 'mistyped' THEN similar_id END AS suggested_id
FROM (
    SELECT request_id, r.customer_id, similar_id,
        CASE WHEN coalesce(name, email, address, city, country) IS NOT NULL THEN 'erasable'
            WHEN c.customer_id IS NOT NULL THEN 'already_erased'
            WHEN r.customer_id IN (SELECT m.customer_id FROM message_customers m WHERE fits)
                THEN 'not_loaded'
            WHEN similar_id IS NOT NULL THEN 'mistyped'
            ELSE 'unknown'
        END AS finding
    FROM erasure_requests r
    LEFT JOIN bronze_customer c ON c.customer_id = r.customer_id
    LEFT JOIN (
        SELECT lower(trim(customer_id, ' ')) AS spelling, min(customer_id) AS similar_id
        FROM bronze_customer
        GROUP BY ALL
    ) ON spelling = lower(trim(r.customer_id, ' ')) AND spelling <> ''
)
