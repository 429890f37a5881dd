-- The largest 30-day counter of each listing and month.
SELECT shop_id, item_id, date_trunc('month', scraper_timestamp) AS opens, max(sold) AS units
FROM utc_scrapes
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL AND sold >= 0
GROUP BY ALL
