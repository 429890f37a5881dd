WITH timed AS (
    SELECT shop_id, item_id, epoch(date_trunc('second', scraper_timestamp))::BIGINT AS at_second
    FROM utc_scrapes
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
)
SELECT
    shop_id, item_id,
    max(at_second) - min(at_second) AS seconds,
    make_timestamp((min(at_second) + seconds // 2) * 1000000) AS midpoint
FROM timed
GROUP BY shop_id, item_id
