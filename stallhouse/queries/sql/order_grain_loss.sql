-- uses: ranked_order_rows
SELECT seller_id,
    count(*) FILTER (in_line = 1) AS line_rows,
    sum(total_price) FILTER (in_line = 1) AS line_sales,
    count(*) FILTER (in_order = 1) AS order_rows,
    coalesce(sum(total_price) FILTER (in_order = 1), 0) AS order_sales,
    line_sales - order_sales AS lost_sales,
    lost_sales::DOUBLE / nullif(line_sales, 0)::DOUBLE AS lost_share
FROM ranked_order_rows
GROUP BY seller_id
