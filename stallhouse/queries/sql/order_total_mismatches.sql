-- uses: message_events, message_lines
WITH summed AS (
    SELECT message_id, order_id, sum(units * CAST(price AS DECIMAL(28, 2))) AS item_total
    FROM message_lines
    GROUP BY ALL
    HAVING bool_and((units BETWEEN 1 AND 999 AND price >= 0 AND price < 10000) IS TRUE)
), stated AS (
    SELECT message_id, TRY_CAST(doc ->> '$.total_amount' AS DECIMAL(18, 2)) AS stated_total
    FROM message_events
    WHERE stream_name = 'orders'
        AND json_type(doc, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT message_id, order_id, stated_total, item_total, stated_total - item_total AS difference
FROM summed JOIN stated USING (message_id)
WHERE stated_total <> item_total
