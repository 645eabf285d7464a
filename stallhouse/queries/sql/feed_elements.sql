-- The elements of the responses that are one JSON array of objects.
SELECT feed, fetched_at, unnest(json_extract(doc, '$[*]')) AS element
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM catalog_responses)
WHERE json_type(doc) = 'ARRAY' AND list_distinct(json_type(doc, '$[*]')) = ['OBJECT']
