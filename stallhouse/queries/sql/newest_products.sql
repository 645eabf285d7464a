-- uses: valid_products, valid_feed_products
-- Each product's latest valid row among bronze and the feeds.
SELECT *
FROM (SELECT * FROM valid_products UNION ALL SELECT * FROM valid_feed_products)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY load_datetime DESC, name, category, unit_price, stock, seller_id) = 1
