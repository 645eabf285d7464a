-- uses: valid_sellers, valid_feed_sellers, gold_sellers, newest_products, gold_orders
WITH newest AS (
    SELECT *
    FROM (SELECT * FROM valid_sellers UNION ALL SELECT * FROM valid_feed_sellers)
    QUALIFY row_number() OVER (
        PARTITION BY seller_id ORDER BY load_datetime DESC, name, category, status) = 1
), named AS (
    -- A seller whose values did not really change keeps the spelling of the first refresh.
    SELECT seller_id,
        CASE WHEN lower(n.name) = lower(s.name)
            AND lower(rtrim(n.category, ' ')) = lower(rtrim(s.category, ' '))
            AND rtrim(n.status, ' ') = rtrim(s.status, ' ')
            THEN s.name ELSE n.name END AS seller_name
    FROM newest n LEFT JOIN gold_sellers s USING (seller_id)
), sold AS (
    SELECT p.seller_id, order_id, customer_id, total_price
    FROM gold_orders JOIN newest_products p USING (product_id)
)
SELECT seller_id, seller_name, sum(total_price) AS total_sales, count(order_id) AS total_orders,
    count(DISTINCT customer_id) AS unique_customers
FROM named LEFT JOIN sold USING (seller_id)
GROUP BY ALL
