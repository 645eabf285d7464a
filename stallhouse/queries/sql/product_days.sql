-- uses: valid_products
-- Each product's last valid row of each load day, with the values that are compared.
SELECT * EXCLUDE (load_datetime), CAST(load_datetime AS DATE) AS load_date,
    [seller_id, lower(name), lower(rtrim(category, ' ')), unit_price::VARCHAR, stock::VARCHAR]
        AS compared
FROM valid_products
QUALIFY row_number() OVER (
    PARTITION BY product_id, load_date
    ORDER BY load_datetime DESC, name, category, unit_price, stock, seller_id) = 1
