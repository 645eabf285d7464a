-- Each page's host and path, with the longest rule that fits them.
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
addresses AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM addresses LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || addresses.host, '.' || rules.host)
        AND starts_with(addresses.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
