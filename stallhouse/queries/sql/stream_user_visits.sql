-- uses: first_click_arrivals
WITH marked AS (
    SELECT *,
        event_timestamp > lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp)
            + INTERVAL 30 MINUTE AS opens
    FROM first_click_arrivals
    WHERE trim(user_id, ' ') <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS visit
    FROM marked
)
SELECT user_id, min(event_timestamp) AS visit_start, max(event_timestamp) AS visit_end,
    count(*) AS events,
    count(*) FILTER (lower(rtrim(event_type, ' ')) = 'checkout_start') AS checkouts
FROM numbered
GROUP BY user_id, visit
