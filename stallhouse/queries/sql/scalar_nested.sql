-- uses: message_customers, message_lines
SELECT 'customer' AS parent, field, count(v) AS filled, count(*) - count(v) AS missing
FROM (SELECT *, customer_id AS id FROM message_customers)
    UNPIVOT INCLUDE NULLS (v FOR field IN (id, name, email, address, city, country))
GROUP BY field
UNION ALL
SELECT 'items', field, count(v), count(*) - count(v)
FROM message_lines UNPIVOT INCLUDE NULLS (v FOR field IN (product_id, quantity, unit_price))
GROUP BY field
