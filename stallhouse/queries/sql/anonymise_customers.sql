SELECT * FROM bronze_customer ANTI JOIN erasure_requests USING (customer_id)
UNION ALL BY NAME
SELECT customer_id, load_datetime
FROM bronze_customer SEMI JOIN erasure_requests USING (customer_id)
