WITH fetches AS (
    SELECT feed, source_url, fetched_at,
        coalesce(json_type(doc) = 'ARRAY'
            AND len([t FOR t IN json_type(doc, '$[*]') IF t <> 'OBJECT']) = 0, false) AS readable,
        CASE WHEN readable THEN json_extract(doc, '$[*]') ELSE [] END AS elements,
        len([e FOR e IN elements IF
            length(e ->> 'seller_id') > 100 OR length(e ->> 'category') > 100
            OR length(e ->> 'name') > 255
            OR (feed = 'sellers' AND length(e ->> 'status') > 100)
            OR (feed = 'products' AND length(e ->> 'product_id') > 100)
            OR (feed = 'products' AND length(e ->> 'unit_price') > 255)]) AS refused
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM catalog_responses)
    WHERE feed IN ('products', 'sellers')
)
SELECT feed, source_url, count(*) AS fetches, count(*) FILTER (NOT readable) AS unreadable_fetches,
    CAST(sum(len(elements) - refused) AS BIGINT) AS rows_accepted,
    CAST(sum(refused) AS BIGINT) AS rows_refused,
    max(fetched_at) AS last_fetched_at,
    max(fetched_at) FILTER (readable) AS last_readable_at,
    last_fetched_at IS DISTINCT FROM last_readable_at AS is_failing
FROM fetches
GROUP BY feed, source_url
