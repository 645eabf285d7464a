-- uses: bronze_to_silver, clean_customers
WITH bronze AS (
    SELECT 'customer' AS table_name, load_datetime,
        coalesce(name, email, address, city, country) IS NULL
            OR customer_id IN (SELECT customer_id FROM erasure_requests) AS erased
    FROM bronze_customer
    UNION ALL
    SELECT 'product', load_datetime, false FROM bronze_product
    UNION ALL
    SELECT 'seller', load_datetime, false FROM bronze_seller
    UNION ALL
    SELECT 'orders', load_datetime, false FROM bronze_orders
    UNION ALL
    SELECT 'clickstream', load_datetime, false FROM bronze_clickstream
), silver AS (
    SELECT table_name, max(row_count) AS late, min(row_count) AS early, max(rows_closed) AS closed,
        if(table_name = 'customer', (
            SELECT count(*)
            FROM clean_customers SEMI JOIN erasure_requests USING (customer_id)
            WHERE load_datetime < TIMESTAMP '2025-01-01'
        ), 0) AS erased_rows
    FROM bronze_to_silver
    GROUP BY table_name
)
SELECT 'bronze.' || table_name AS table_name, count(load_datetime) AS rows_before,
    count(*) FILTER (load_datetime < TIMESTAMP '2025-01-01') AS rows_after,
    0::BIGINT AS rows_reopened,
    count(*) FILTER (load_datetime < TIMESTAMP '2025-01-01' AND erased) AS erased_rows
FROM silver LEFT JOIN bronze USING (table_name)
GROUP BY silver.table_name
UNION ALL
SELECT 'silver.' || table_name, late, early, closed, erased_rows FROM silver
UNION ALL
SELECT 'gold.' || table_name, late - closed, early, 0, erased_rows FROM silver
UNION ALL
SELECT 'audit_purge', count(*), count(*), 0, 0
FROM (SELECT 1 FROM audit_purge UNION ALL SELECT 1 FROM erasure_requests)
