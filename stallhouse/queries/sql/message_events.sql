-- Order and click messages. doc is null unless the body is one JSON object.
SELECT *,
    CASE WHEN seconds >= 0 AND seconds < 253402300800
        THEN make_timestamp(CAST(floor(seconds) AS BIGINT) * 1000000) END AS event_time
FROM (
    SELECT *,
        CASE WHEN json_type(doc, '$.timestamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.timestamp' AS DOUBLE) END AS seconds
    FROM (
        SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END AS doc
        FROM (
            SELECT 'orders' AS stream_name, * FROM order_messages
            UNION ALL
            SELECT 'clickstream', * FROM click_messages
        )
    )
)
