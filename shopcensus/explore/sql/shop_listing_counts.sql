SELECT shop_id, count(DISTINCT item_id) AS listings FROM listing_snapshots GROUP BY shop_id
