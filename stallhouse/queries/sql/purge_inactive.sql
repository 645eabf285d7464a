-- uses: inactive_customers
SELECT customer_id,
    CASE WHEN NOT purged THEN COLUMNS(['name', 'email', 'address', 'city', 'country']) END,
    purged, (SELECT count(*) FROM audit_purge a WHERE a.customer_id = c.customer_id)
        + purged::INTEGER AS audit_rows
FROM (SELECT *, customer_id IN (SELECT * FROM inactive_customers) AS purged FROM bronze_customer) c
