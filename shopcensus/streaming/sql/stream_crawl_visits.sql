WITH paused AS (
    SELECT
        shop_id, item_id, scraper_timestamp,
        scraper_timestamp - INTERVAL 30 MINUTE
            > lag(scraper_timestamp) OVER (PARTITION BY shop_id ORDER BY scraper_timestamp) AS opens
    FROM utc_scrapes
    WHERE shop_id IS NOT NULL AND scraper_timestamp IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (opens) OVER (PARTITION BY shop_id ORDER BY scraper_timestamp) AS visit
    FROM paused
)
SELECT
    shop_id,
    min(scraper_timestamp) AS visit_start,
    max(scraper_timestamp) AS visit_end,
    count(*) AS scrapes,
    count(DISTINCT item_id) AS listings
FROM numbered
GROUP BY shop_id, visit
