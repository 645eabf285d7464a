-- Each document's measures, and the verdict on its source under a beta prior fitted by moments.
WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
            unnest(list_transform(range(1, len(words) - 3), lambda n: words[n:n + 4])) AS five
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated_windows)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        base_failed OR 2 * n_symbols > n_words AS failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS size, count_if(failed) AS failures FROM measured GROUP BY host
),
shrunk AS (
    SELECT host, failures / size AS own, mean * (1 - mean) AS spread,
        CASE WHEN sampling >= 1 OR variance <= spread * sampling THEN 1000
            ELSE least(greatest((1 - sampling) / (variance / spread - sampling) - 1, 2), 1000)
        END AS strength,
        round((failures + mean * strength) / (size + strength), 9) AS host_failure_rate,
        least(own, host_failure_rate) > 0.5 AS host_rejected
    FROM (
        SELECT *, avg(failures / size) OVER () AS mean, avg(1 / size) OVER () AS sampling,
            coalesce(var_samp(failures / size) OVER (), 0) AS variance
        FROM hosts
    )
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT failed AND NOT host_rejected AS kept, measured.host, host_failure_rate, host_rejected
FROM measured JOIN shrunk ON measured.host IS NOT DISTINCT FROM shrunk.host
