-- uses: valid_products
SELECT DISTINCT product_id, CAST(load_datetime AS DATE) AS load_date, unit_price, median_price,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM valid_products
JOIN (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM valid_products
    GROUP BY product_id
    HAVING count(*) >= 3
) USING (product_id)
WHERE unit_price >= 5 * median_price OR 5 * unit_price <= median_price
