-- uses: feed_elements
SELECT *
FROM (
    SELECT element ->> 'product_id' AS product_id, element ->> 'seller_id' AS seller_id,
        element ->> 'name' AS name, element ->> 'category' AS category,
        element ->> 'unit_price' AS unit_price,
        CASE WHEN regexp_full_match(element ->> 'stock', '[+-]?\d+')
            THEN TRY_CAST(element ->> 'stock' AS INTEGER) END AS stock,
        fetched_at AS load_datetime
    FROM feed_elements
    WHERE feed = 'products'
)
WHERE (length(product_id) > 100 OR length(seller_id) > 100 OR length(category) > 100
    OR length(name) > 255 OR length(unit_price) > 255) IS NOT TRUE
