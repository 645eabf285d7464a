-- uses: message_customers
SELECT * EXCLUDE (fits) FROM message_customers
