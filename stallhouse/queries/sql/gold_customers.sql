-- uses: scd2_customers
SELECT customer_id, name, email, country, city FROM scd2_customers WHERE is_current
