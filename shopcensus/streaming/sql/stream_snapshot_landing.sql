SELECT DISTINCT * EXCLUDE (counter)
FROM utc_scrapes
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL AND counter > 0
