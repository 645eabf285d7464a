-- uses: scd2_customers, gold_customers
WITH stored AS (
    SELECT 'bronze' AS layer, *, load_datetime AS row_time FROM bronze_customer
    UNION ALL BY NAME
    SELECT 'silver' AS layer, *, valid_from AS row_time FROM scd2_customers
    UNION ALL BY NAME
    SELECT 'gold' AS layer, * FROM gold_customers
)
SELECT layer, customer_id, row_time,
    CASE WHEN kept THEN COLUMNS(['name', 'email', 'address', 'city', 'country']) END,
    NULL::VARCHAR AS action_type
FROM (
    SELECT *, (customer_id IN (SELECT customer_id FROM erasure_requests)) IS NOT TRUE AS kept
    FROM stored
)
UNION ALL
SELECT 'audit', customer_id, TIMESTAMP '2025-07-06', NULL, NULL, NULL, NULL, NULL, 'DROIT_OUBLI'
FROM erasure_requests
