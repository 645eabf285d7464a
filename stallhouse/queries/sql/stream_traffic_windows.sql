-- uses: first_click_arrivals
SELECT time_bucket(INTERVAL 15 MINUTE, event_timestamp) - to_minutes(earlier) AS window_start,
    lower(rtrim(event_type, ' ')) AS event_type, count(*) AS events,
    count(*) FILTER (coalesce(trim(user_id, ' '), '') = '') AS anonymous_events
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM first_click_arrivals)
GROUP BY ALL
