WITH texts AS (
    SELECT
        doc_id,
        coalesce(lang, '') AS part,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT
        doc_id,
        part,
        concat(
            if(len(words) < 100, 'A', ''),
            if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
            if(regexp_matches(body, '[#$$%&*|]'), 'D', ''),
            if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
        ) AS failed
    FROM texts
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT concat(a.letter, b.letter, c.letter, d.letter, e.letter) AS filter_order, step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT
        *,
        contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM judged LEFT JOIN labels USING (doc_id), steps
)
SELECT
    part,
    filter_order,
    step::INTEGER AS step,
    count(*) FILTER (NOT fails AND NOT gone) AS kept,
    count(*) FILTER (fails AND NOT gone) AS removed,
    count(*) FILTER (fails AND gone) AS redundant,
    count(*) FILTER (failed = filter_order[step]) AS unique_fails,
    count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
    count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM fates
GROUP BY part, filter_order, step
