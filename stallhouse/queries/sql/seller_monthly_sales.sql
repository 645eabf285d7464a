-- uses: gold_order_lines
WITH months AS (
    SELECT seller_id, CAST(date_trunc('month', order_timestamp) AS DATE) AS sales_month,
        sum(total_price) AS total_sales,
        sum(if(lower(rtrim(status, ' ')) = 'cancelled', total_price, 0)) AS cancelled_sales,
        sum(if(lower(rtrim(status, ' ')) = 'returned', total_price, 0)) AS returned_sales,
        count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers
    FROM gold_order_lines
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, b.total_sales AS previous_sales,
    sum(m.total_sales) OVER (PARTITION BY m.seller_id ORDER BY m.sales_month) AS running_sales
FROM months m
LEFT JOIN months b ON b.seller_id = m.seller_id AND b.sales_month + INTERVAL 1 MONTH = m.sales_month
