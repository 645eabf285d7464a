-- uses: valid_feed_products, newest_products, scd2_products
SELECT * EXCLUDE (load_datetime), TIMESTAMP '2025-07-04' AS valid_from
FROM newest_products fetched
SEMI JOIN valid_feed_products USING (product_id)
ANTI JOIN scd2_products stored
    ON stored.is_current
    AND (stored.product_id, stored.seller_id, lower(stored.name),
        lower(rtrim(stored.category, ' ')),
            stored.unit_price, stored.stock)
        = (fetched.product_id, fetched.seller_id, lower(fetched.name),
            lower(rtrim(fetched.category, ' ')), fetched.unit_price, fetched.stock)
