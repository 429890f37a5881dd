WITH documents AS (
    SELECT
        line_id, file_name,
        CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END
            AS doc
    FROM crawl_lines
), typed AS (
    SELECT
        *,
        TRY_CAST(doc ->> 'shop_id' AS BIGINT) AS shop_id,
        TRY_CAST(doc ->> 'item_id' AS BIGINT) AS item_id,
        doc ->> 'parent_name' AS parent_name,
        doc ->> 'sub_name' AS sub_name,
        doc ->> 'sub_sub_name' AS sub_sub_name,
        TRY_CAST(doc ->> 'sold' AS BIGINT) AS sold,
        TRY_CAST(doc ->> 'sold_historical' AS BIGINT) AS sold_historical,
        TRY_CAST(doc ->> 'price' AS DOUBLE) AS price,
        make_timestamp(epoch_us(TRY_CAST(doc ->> 'scraper_timestamp' AS TIMESTAMPTZ)))
            AS scraper_timestamp
    FROM documents
), valid AS (
    SELECT * EXCLUDE (file_name, doc)
    FROM typed
    WHERE doc IS NOT NULL
        AND list_bool_and([
            (doc ->> field) IS NULL
                OR json_type(doc -> field) LIKE '%BIGINT'
                AND TRY_CAST(doc ->> field AS BIGINT) IS NOT NULL
            FOR field IN ['shop_id', 'item_id', 'sold', 'sold_historical']
        ])
        AND list_bool_and([
            (doc ->> field) IS NULL OR json_type(doc -> field) = 'VARCHAR'
            FOR field IN ['parent_name', 'sub_name', 'sub_sub_name']
        ])
        AND (
            (doc ->> 'price') IS NULL
            OR json_type(doc -> 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(price)
        )
        AND (
            (doc ->> 'scraper_timestamp') IS NULL
            OR scraper_timestamp IS NOT NULL AND regexp_full_match(
                doc ->> 'scraper_timestamp',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'
            )
        )
)
SELECT
    documents.line_id, file_name,
    CASE WHEN doc IS NULL THEN 'malformed' WHEN valid.line_id IS NULL THEN 'bad_value' ELSE 'ok' END
        AS status,
    valid.* EXCLUDE (line_id)
FROM documents
LEFT JOIN valid ON valid.line_id = documents.line_id
