-- uses: feed_elements
SELECT *
FROM (
    SELECT element ->> 'seller_id' AS seller_id, element ->> 'name' AS name,
        element ->> 'category' AS category, element ->> 'status' AS status,
        fetched_at AS load_datetime
    FROM feed_elements
    WHERE feed = 'sellers'
)
WHERE (length(seller_id) > 100 OR length(name) > 255 OR length(category) > 100
    OR length(status) > 100) IS NOT TRUE
