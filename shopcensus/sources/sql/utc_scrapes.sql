-- The snapshots with UTC times, their month and their reconciled counter.
SELECT
    * REPLACE (make_timestamp(epoch_us(scraper_timestamp)) AS scraper_timestamp),
    strftime(make_timestamp(epoch_us(scraper_timestamp)), '%Y%m') AS yearmonth,
    CASE WHEN sold > sold_historical THEN sold ELSE sold_historical END AS counter
FROM listing_snapshots
