-- uses: gold_clicks
WITH steps AS (
    SELECT session_id, event_timestamp AS time, lower(rtrim(event_type, ' ')) AS kind
    FROM gold_clicks
), with_view AS (
    SELECT *, min(time) FILTER (kind = 'view_page') OVER (PARTITION BY session_id) AS viewed_at
    FROM steps
), with_cart AS (
    SELECT *,
        min(time) FILTER (kind = 'add_to_cart' AND time >= viewed_at)
            OVER (PARTITION BY session_id) AS carted_at
    FROM with_view
), per_session AS (
    SELECT min(time)::DATE AS session_date, min(viewed_at) AS viewed_at,
        min(carted_at) AS carted_at,
        min(time) FILTER (kind = 'checkout_start' AND time >= carted_at) AS checked_out_at
    FROM with_cart
    GROUP BY session_id
)
SELECT session_date, count(*) AS sessions, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(checked_out_at) AS checked_out, checked_out / nullif(viewed, 0) AS checkout_rate
FROM per_session
GROUP BY session_date
