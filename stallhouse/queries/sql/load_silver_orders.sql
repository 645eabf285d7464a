-- uses: clean_orders
-- An order belongs to the first run that sees any valid row of it.
SELECT * EXCLUDE (load_datetime),
    if(load_datetime < TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01', TIMESTAMP '2025-07-01')
        AS silver_load_datetime
FROM clean_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY silver_load_datetime, load_datetime DESC, product_id, quantity, unit_price,
        customer_id, status, order_timestamp) = 1
