-- uses: gold_order_lines, scd2_products, scd2_sellers
SELECT p.seller_id, rtrim(s.status, ' ') AS seller_status, count(*) AS order_lines,
    count(DISTINCT order_id) AS total_orders, sum(total_price) AS total_sales,
    count(*) FILTER (l.unit_price <> p.unit_price) AS off_price_lines
FROM gold_order_lines l
ASOF LEFT JOIN scd2_products p ON p.product_id = l.product_id AND order_timestamp >= p.valid_from
ASOF LEFT JOIN scd2_sellers s ON s.seller_id = p.seller_id AND order_timestamp >= s.valid_from
GROUP BY ALL
