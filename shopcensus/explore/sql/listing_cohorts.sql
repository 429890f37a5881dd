SELECT shop_id, item_id, min(scraper_timestamp)::DATE AS first_date, min(yearmonth)::INT AS cohort
FROM utc_scrapes
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
GROUP BY ALL
