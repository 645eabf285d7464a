-- uses: message_customers
WITH erased AS (
    SELECT * FROM bronze_customer WHERE coalesce(name, email, address, city, country) IS NULL
), complete AS (
    SELECT *
    FROM (
        SELECT *, NULL AS message_id FROM bronze_customer
        UNION ALL
        SELECT * EXCLUDE (fits) FROM message_customers WHERE fits
    ) ANTI JOIN erased USING (customer_id)
    WHERE trim(customer_id, ' ') <> '' AND trim(name, ' ') <> '' AND trim(email, ' ') <> ''
        AND trim(address, ' ') <> '' AND trim(city, ' ') <> '' AND trim(country, ' ') <> ''
), days AS (
    SELECT * EXCLUDE (load_datetime, message_id),
        CAST(CAST(load_datetime AS DATE) + 1 AS TIMESTAMP) AS valid_from,
        [lower(rtrim(v, ' ')) FOR v IN [name, email, address, city, country]] AS compared
    FROM (SELECT * FROM complete UNION ALL SELECT *, NULL FROM erased)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, valid_from
        ORDER BY load_datetime DESC, message_id DESC NULLS LAST) = 1
), opened AS (
    SELECT * EXCLUDE (compared)
    FROM days
    QUALIFY compared IS DISTINCT FROM lag(compared) OVER (
        PARTITION BY customer_id ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current
FROM opened
