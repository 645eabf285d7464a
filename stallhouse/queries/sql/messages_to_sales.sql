-- uses: valid_feed_sellers, valid_feed_products, valid_message_lines
WITH named AS (
    SELECT seller_id, name AS seller_name
    FROM valid_feed_sellers
    QUALIFY row_number() OVER (
        PARTITION BY seller_id ORDER BY load_datetime DESC, name, category, status) = 1
), owners AS (
    SELECT product_id, seller_id
    FROM valid_feed_products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY load_datetime DESC, name, category, unit_price, stock, seller_id) = 1
), chosen AS (
    SELECT *
    FROM valid_message_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY load_datetime DESC, product_id, quantity, unit_price, customer_id, status,
            order_timestamp) = 1
)
SELECT seller_id, seller_name, sum(quantity * unit_price) AS total_sales,
    count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM named LEFT JOIN (SELECT * FROM chosen JOIN owners USING (product_id)) USING (seller_id)
GROUP BY ALL
