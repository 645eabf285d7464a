-- uses: gold_order_lines
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER)
        AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER () AS INTEGER)
        AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER () AS INTEGER)
        AS money_score
FROM (
    SELECT customer_id,
        CAST(greatest(DATE '2025-07-01' - max(order_timestamp)::DATE, 0) AS INTEGER)
            AS recency_days,
        count(DISTINCT order_id) AS total_orders, sum(total_price) AS total_spent
    FROM gold_order_lines
    GROUP BY ALL
)
