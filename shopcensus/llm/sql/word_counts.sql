WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own
        || ' ' || lead(word, 3) OVER own || ' ' || lead(word, 4) OVER own AS run
    FROM placed
    WINDOW own AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM runs
    WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + shift) AS n_repeat_words
    FROM repeated, range(5) shifts(shift)
    GROUP BY row_no
), counted AS (
    SELECT *, list_filter(string_split(text, chr(10)),
        lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts LEFT JOIN covered USING (row_no)
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words
FROM counted
