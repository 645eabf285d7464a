-- uses: read_times
-- Bronze order lines with their numbers and time read, and the columns that fail validation.
SELECT *,
    concat_ws(',',
        CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id' END,
        CASE WHEN coalesce(trim(product_id, ' '), '') = '' THEN 'product_id' END,
        CASE WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'customer_id' END,
        CASE WHEN (units BETWEEN 1 AND 999) IS NOT TRUE THEN 'quantity' END,
        CASE WHEN (price >= 0 AND price < 10000) IS NOT TRUE THEN 'unit_price' END,
        CASE WHEN (lower(rtrim(status, ' ')) IN ('placed', 'shipped', 'cancelled', 'returned'))
            IS NOT TRUE THEN 'status' END,
        CASE WHEN time IS NULL THEN 'order_timestamp' END) AS reasons
FROM (
    SELECT o.*, t.time,
        CASE WHEN regexp_full_match(quantity, ' *[+-]?\d+ *')
            THEN TRY_CAST(quantity AS INTEGER) END AS units,
        CASE WHEN regexp_full_match(unit_price, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN TRY_CAST(unit_price AS DECIMAL(18, 2)) END AS price
    FROM bronze_orders o LEFT JOIN read_times t ON t.text = o.order_timestamp
)
