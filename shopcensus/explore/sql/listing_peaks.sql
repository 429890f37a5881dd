SELECT
    shop_id, item_id,
    max(sold) AS recent_units,
    max(counter) AS lifetime_units,
    max(scraper_timestamp) AS last_seen
FROM utc_scrapes
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
