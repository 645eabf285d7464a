-- uses: ranked_order_rows, valid_message_lines
WITH stored AS (
    SELECT order_id, product_id, customer_id, quantity, unit_price, status, order_timestamp,
        load_datetime
    FROM ranked_order_rows
    WHERE in_line = 1
), batch AS (
    SELECT * EXCLUDE (message_id, item_number)
    FROM valid_message_lines
    QUALIFY row_number() OVER (
        PARTITION BY order_id, product_id
        ORDER BY load_datetime DESC, quantity, unit_price, customer_id, status, order_timestamp) = 1
), changed AS (
    SELECT b.*, if(s.status IS NULL, 'inserted', 'replaced') AS merge_action,
        s.status AS previous_status
    FROM batch b LEFT JOIN stored s USING (order_id, product_id)
    WHERE s.status IS NULL OR b.load_datetime > s.load_datetime
)
SELECT * FROM changed
UNION ALL
SELECT *, 'untouched', NULL FROM stored ANTI JOIN changed USING (order_id, product_id)
