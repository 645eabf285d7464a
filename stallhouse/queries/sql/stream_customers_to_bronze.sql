-- uses: insert_new_customers
SELECT * FROM bronze_customer
UNION ALL
SELECT * FROM insert_new_customers
