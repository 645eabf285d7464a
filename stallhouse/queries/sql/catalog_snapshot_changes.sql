-- uses: product_days
WITH calendar AS (
    SELECT load_date, lead(load_date) OVER (ORDER BY load_date) AS next_date
    FROM (SELECT DISTINCT CAST(load_datetime AS DATE) AS load_date FROM bronze_product)
), day_before AS (
    SELECT next_date AS load_date, product_id, unit_price, compared
    FROM product_days JOIN calendar USING (load_date)
    WHERE next_date IS NOT NULL
)
SELECT load_date, product_id,
    CASE WHEN o.compared IS NULL THEN 'added' WHEN n.compared IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    nullif(concat_ws(',',
        CASE WHEN o.compared[1] <> n.compared[1] THEN 'seller_id' END,
        CASE WHEN o.compared[2] <> n.compared[2] THEN 'name' END,
        CASE WHEN o.compared[3] <> n.compared[3] THEN 'category' END,
        CASE WHEN o.compared[4] <> n.compared[4] THEN 'unit_price' END,
        CASE WHEN o.compared[5] <> n.compared[5] THEN 'stock' END), '') AS changed_columns,
    o.unit_price AS old_price, n.unit_price AS new_price
FROM product_days n FULL JOIN day_before o USING (load_date, product_id)
WHERE o.compared IS DISTINCT FROM n.compared
