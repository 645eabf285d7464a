-- uses: clean_customers, logged_erasures
SELECT layer, customer_id,
    CASE WHEN (last_erased_at > TIMESTAMP '2025-06-01') IS NOT TRUE
        THEN COLUMNS(['name', 'email', 'address', 'city', 'country']) END
FROM (
    SELECT 'bronze' AS layer, * FROM bronze_customer
    UNION ALL
    SELECT 'silver', * FROM clean_customers
    UNION ALL
    SELECT 'gold', * REPLACE (NULL AS address) FROM clean_customers
) LEFT JOIN logged_erasures USING (customer_id)
