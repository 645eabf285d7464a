-- uses: time_texts
-- Every time text that occurs anywhere and can be read, with its value.
SELECT text, TRY_CAST(rtrim(head, 'Z') AS TIMESTAMP) AS time
FROM (SELECT DISTINCT text, trim(replace(left(text, 23), 'T', ' '), ' ') AS head FROM time_texts)
WHERE regexp_full_match(head, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,3})?)?Z?)?')
  AND left(head, 4) >= '1753'
