SELECT * FROM audit_purge
UNION ALL
SELECT customer_id, TIMESTAMP '2025-07-06', 'DROIT_OUBLI' FROM erasure_requests
