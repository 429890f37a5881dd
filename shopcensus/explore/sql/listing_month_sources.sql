WITH sightings AS (
    SELECT shop_id, item_id, yearmonth, true AS scraped FROM utc_scrapes
    UNION ALL
    SELECT shop_id, item_id, yearmonth, false FROM utc_catalog
)
SELECT
    shop_id, item_id, yearmonth,
    nullif(count(*) FILTER (scraped), 0) AS scrapes,
    nullif(count(*) FILTER (NOT scraped), 0) AS catalog_rows
FROM sightings
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND yearmonth IS NOT NULL
GROUP BY ALL
