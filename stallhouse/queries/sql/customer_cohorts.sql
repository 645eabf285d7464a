-- uses: gold_order_lines
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT customer_id, CAST(date_trunc('month', min(order_timestamp)) AS DATE) AS cohort_month
        FROM gold_order_lines
        GROUP BY ALL
    )
)
SELECT cohort_month,
    CAST(12 * (order_year - year(cohort_month)) + order_month - month(cohort_month) AS INTEGER)
        AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention, sum(total_price) AS total_sales
FROM gold_order_lines JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
