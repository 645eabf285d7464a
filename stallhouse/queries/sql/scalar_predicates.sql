-- uses: typed_orders
SELECT column_name, raw_value, count(*) AS row_count
FROM typed_orders UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    order_id, product_id, customer_id, quantity, unit_price, status, order_timestamp))
WHERE contains(reasons, column_name)
GROUP BY ALL
