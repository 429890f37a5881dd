-- The catalog with UTC times and their month.
SELECT
    * REPLACE (make_timestamp(epoch_us(scraper_timestamp)) AS scraper_timestamp),
    strftime(make_timestamp(epoch_us(scraper_timestamp)), '%Y%m') AS yearmonth
FROM listing_catalog
