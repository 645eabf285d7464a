-- uses: clean_orders, gold_products
SELECT seller_id, count(*) AS order_lines,
    count(*) FILTER (statuses = ['placed']) AS open_lines,
    count(shipped_at) AS shipped_lines,
    count(*) FILTER ('cancelled' IN statuses) AS cancelled_lines,
    count(*) FILTER ('returned' IN statuses) AS returned_lines,
    count(*) FILTER (shipped_at <= ordered_at + INTERVAL 3 DAY) AS on_time_lines,
    on_time_lines / nullif(shipped_lines, 0) AS on_time_rate
FROM (
    SELECT order_id, product_id, list(DISTINCT lower(rtrim(status, ' '))) AS statuses,
        min(order_timestamp) AS ordered_at,
        min(load_datetime) FILTER (lower(rtrim(status, ' ')) = 'shipped') AS shipped_at
    FROM clean_orders
    GROUP BY ALL
) JOIN gold_products USING (product_id)
GROUP BY seller_id
