-- uses: valid_sellers, valid_products, load_silver_orders
WITH runs (as_of, is_last) AS (
    VALUES (TIMESTAMP '2025-01-01', false), (TIMESTAMP '2025-07-01', true)
), seller_states AS (
    SELECT as_of, seller_id, name,
        [lower(name), lower(rtrim(category, ' ')), rtrim(status, ' ')] AS compared
    FROM valid_sellers JOIN runs ON is_last OR load_datetime < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, seller_id ORDER BY load_datetime DESC, name, category, status) = 1
), sellers AS (
    -- A seller whose values did not really change keeps the spelling of the first refresh.
    SELECT as_of, seller_id,
        arg_min(name, as_of) OVER (PARTITION BY seller_id, compared) AS seller_name
    FROM seller_states
), products AS (
    SELECT as_of, product_id, seller_id
    FROM valid_products JOIN runs ON is_last OR load_datetime < as_of
    QUALIFY row_number() OVER (
        PARTITION BY as_of, product_id
        ORDER BY load_datetime DESC, name, category, unit_price, stock, seller_id) = 1
), sold AS (
    SELECT as_of, seller_id, order_id, customer_id, quantity * unit_price AS total_price
    FROM load_silver_orders JOIN products USING (product_id)
    WHERE silver_load_datetime <= as_of
)
SELECT as_of, seller_id, seller_name, sum(total_price) AS total_sales,
    count(order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
FROM sellers LEFT JOIN sold USING (as_of, seller_id)
GROUP BY ALL
