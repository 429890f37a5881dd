-- The highest counter per listing and instant, with its neighbours in time.
SELECT
    shop_id, item_id, scraper_timestamp,
    max(counter) AS counter,
    lag(scraper_timestamp) OVER listing AS previous_timestamp,
    lag(max(counter)) OVER listing AS previous_counter,
    lead(max(counter)) OVER listing AS next_counter
FROM utc_scrapes
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL AND counter > 0
GROUP BY shop_id, item_id, scraper_timestamp
WINDOW listing AS (PARTITION BY shop_id, item_id ORDER BY scraper_timestamp)
