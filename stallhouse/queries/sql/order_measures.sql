-- uses: gold_order_lines
SELECT * EXCLUDE (seller_id) FROM gold_order_lines
