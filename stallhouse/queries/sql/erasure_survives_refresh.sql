-- uses: clean_customers, insert_new_customers
SELECT customer_id, if(kept, name, NULL) AS name, if(kept, email, NULL) AS email,
    if(kept, country, NULL) AS country, if(kept, city, NULL) AS city
FROM (
    SELECT *, (customer_id IN (SELECT customer_id FROM erasure_requests)) IS NOT TRUE AS kept
    FROM clean_customers
)
UNION ALL
SELECT customer_id, name, email, country, city
FROM insert_new_customers
WHERE trim(customer_id, ' ') <> '' AND trim(name, ' ') <> '' AND trim(email, ' ') <> ''
    AND trim(address, ' ') <> '' AND trim(city, ' ') <> '' AND trim(country, ' ') <> ''
