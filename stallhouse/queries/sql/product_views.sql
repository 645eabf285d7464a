-- uses: gold_clicks
SELECT event_id, session_id, event_timestamp,
    CASE WHEN trim(user_id, ' ') <> '' THEN user_id END AS viewer,
    regexp_extract(url, '^/product/([^?#]*)', 1) AS product_id
FROM gold_clicks
WHERE lower(rtrim(event_type, ' ')) = 'view_page' AND starts_with(url, '/product/')
