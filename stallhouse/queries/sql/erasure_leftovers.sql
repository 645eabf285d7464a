-- uses: logged_erasures, message_customers
SELECT *
FROM (
    SELECT *,
        EXISTS (
            SELECT 1 FROM bronze_customer b
            WHERE b.customer_id = e.customer_id
                AND coalesce(name, email, address, city, country) IS NOT NULL) AS in_bronze,
        (SELECT count(*) FROM message_customers m
            WHERE m.customer_id = e.customer_id
                AND coalesce(name, email, address, city, country) IS NOT NULL) AS message_count
    FROM logged_erasures e
)
WHERE in_bronze OR message_count > 0
