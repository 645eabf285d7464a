-- uses: scd2_products, gold_order_lines
WITH numbered AS (
    SELECT *, count(*) FILTER (stock > 0) OVER (PARTITION BY product_id ORDER BY valid_from) AS run
    FROM scd2_products
), runs AS (
    SELECT product_id, min(valid_from) AS spell_start,
        last(valid_to ORDER BY valid_from) AS spell_end, arg_min(seller_id, valid_from) AS seller_id
    FROM numbered
    WHERE stock = 0
    GROUP BY product_id, run
)
SELECT r.*, count(order_id) AS order_lines, coalesce(sum(quantity), 0)::BIGINT AS units
FROM runs r
LEFT JOIN gold_order_lines l
    ON l.product_id = r.product_id AND order_timestamp >= spell_start
    AND (spell_end IS NULL OR order_timestamp < spell_end)
GROUP BY ALL
