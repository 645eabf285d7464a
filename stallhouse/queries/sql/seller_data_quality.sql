-- uses: typed_products
SELECT nullif(trim(seller_id, ' '), '') AS seller_id, CAST(load_datetime AS DATE) AS load_date,
    count(*) AS rows_sent,
    count(*) FILTER (reasons <> '') AS rows_rejected,
    count(*) FILTER (contains(reasons, 'product_id')) AS bad_product_id,
    count(*) FILTER (contains(reasons, 'name')) AS bad_name,
    count(*) FILTER (contains(reasons, 'category')) AS bad_category,
    count(*) FILTER (contains(reasons, 'unit_price')) AS bad_price,
    count(*) FILTER (contains(reasons, 'stock')) AS bad_stock,
    rows_rejected / rows_sent AS reject_rate
FROM typed_products
GROUP BY 1, 2
