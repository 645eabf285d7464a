-- uses: typed_orders
SELECT 'order_timestamp' AS column_name, order_timestamp AS raw_value, count(*) AS row_count,
    time AS as_time, CAST(time AS DATE) AS as_date, strftime(time, '%H:%M:%S.%g') AS time_of_day,
    time >= TIMESTAMP '2023-01-06' AS is_retained
FROM typed_orders
GROUP BY order_timestamp, time
