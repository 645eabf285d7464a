-- uses: gold_clicks
SELECT session_id,
    first(user_id ORDER BY event_timestamp, event_id) FILTER (trim(user_id, ' ') <> '') AS user_id,
    min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    first(url ORDER BY event_timestamp, event_id) AS entry_url,
    last(url ORDER BY event_timestamp, event_id) AS exit_url,
    count(*) FILTER (kind = 'view_page') AS page_views,
    count(*) FILTER (kind = 'add_to_cart') AS cart_adds,
    count(*) FILTER (kind = 'checkout_start') AS checkouts
FROM (SELECT *, lower(rtrim(event_type, ' ')) AS kind FROM gold_clicks)
GROUP BY session_id
