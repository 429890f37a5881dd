SELECT
    shop_id, item_id, scraper_timestamp, yearmonth, sold AS recent_units, counter AS lifetime_units
FROM utc_scrapes
