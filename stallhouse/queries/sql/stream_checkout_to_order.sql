-- uses: first_click_arrivals, valid_message_lines
SELECT event_id, user_id, event_timestamp AS checkout_time, order_id, order_timestamp AS order_time
FROM first_click_arrivals
LEFT JOIN valid_message_lines
    ON customer_id = user_id
    AND order_timestamp BETWEEN event_timestamp AND event_timestamp + INTERVAL 30 MINUTE
WHERE lower(rtrim(event_type, ' ')) = 'checkout_start' AND trim(user_id, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY order_timestamp, order_id) = 1
