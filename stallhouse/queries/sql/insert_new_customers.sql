-- uses: message_customers
SELECT * EXCLUDE (message_id, fits)
FROM message_customers ANTI JOIN bronze_customer USING (customer_id)
WHERE fits AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_datetime, message_id) = 1
