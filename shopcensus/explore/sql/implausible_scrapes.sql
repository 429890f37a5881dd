SELECT *
FROM checked_snapshots
WHERE least(sold, sold_historical) < 0 OR sold > sold_historical OR sold > 0 AND price <= 0
