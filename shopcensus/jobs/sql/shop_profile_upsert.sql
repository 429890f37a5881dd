WITH candidates AS (
    SELECT *, NULL::TIMESTAMP AS scraper_timestamp, false AS recrawled FROM shop_profiles
    UNION ALL
    SELECT * REPLACE (make_timestamp(epoch_us(scraper_timestamp)) AS scraper_timestamp), true
    FROM profile_recrawls
)
SELECT
    * EXCLUDE (recrawled),
    CASE
        WHEN bool_and(recrawled) OVER shop THEN 'insert'
        WHEN bool_or(recrawled) OVER shop THEN 'update'
        ELSE 'keep'
    END AS action
FROM candidates
WHERE shop_id IS NOT NULL
WINDOW shop AS (PARTITION BY shop_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY shop_id
    ORDER BY recrawled DESC, scraper_timestamp DESC NULLS LAST, username DESC NULLS LAST,
        name DESC NULLS LAST, provinsi DESC NULLS LAST, kabupaten DESC NULLS LAST,
        kecamatan DESC NULLS LAST, tipe_toko DESC NULLS LAST
)
