-- uses: message_customers, clean_customers, insert_new_customers
-- A request erases whom bronze holds after the first run; others arrive later with their data.
WITH requested AS (
    SELECT customer_id
    FROM (
        SELECT customer_id FROM bronze_customer
        UNION ALL
        SELECT customer_id FROM insert_new_customers WHERE load_datetime < TIMESTAMP '2025-07-02'
    ) SEMI JOIN erasure_requests USING (customer_id)
), blank AS (
    SELECT customer_id
    FROM (SELECT * FROM bronze_customer UNION ALL SELECT * FROM insert_new_customers)
    WHERE coalesce(name, email, address, city, country) IS NULL
), offered AS (
    SELECT customer_id, [name, email, address, city, country] AS details,
        if(load_datetime < TIMESTAMP '2025-07-02', TIMESTAMP '2025-07-02', TIMESTAMP '2025-07-04')
            AS valid_from
    FROM message_customers ANTI JOIN blank USING (customer_id)
    WHERE fits AND len(list_filter([customer_id, name, email, address, city, country],
        lambda value: trim(value, ' ') <> '')) = 6
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from ORDER BY load_datetime DESC, message_id DESC) = 1
), opened AS (
    SELECT *, list_transform(details, lambda value: lower(rtrim(value, ' '))) AS compared,
        customer_id IN (SELECT customer_id FROM requested) AS erased
    FROM (
        SELECT * FROM offered
        UNION ALL
        SELECT customer_id, [name, email, address, city, country], TIMESTAMP '2025-07-01'
        FROM clean_customers
    )
    QUALIFY compared
        IS DISTINCT FROM lag(compared) OVER (PARTITION BY customer_id ORDER BY valid_from)
), kept AS (
    SELECT customer_id, if(erased, NULL, details) AS details, valid_from
    FROM opened
    WHERE NOT erased OR valid_from < TIMESTAMP '2025-07-04'
)
SELECT customer_id, details[1] AS name, details[2] AS email, details[3] AS address,
    details[4] AS city, details[5] AS country, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM kept
