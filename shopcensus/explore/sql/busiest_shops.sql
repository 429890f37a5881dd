SELECT shop_id, count(*) AS scrapes
FROM listing_snapshots
WHERE shop_id IS NOT NULL
GROUP BY shop_id
ORDER BY scrapes DESC, shop_id
