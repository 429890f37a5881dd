SELECT *, false AS is_pending FROM checked_snapshots
UNION ALL
SELECT * REPLACE (make_timestamp(epoch_us(scraper_timestamp)) AS scraper_timestamp), true
FROM snapshot_delivery
