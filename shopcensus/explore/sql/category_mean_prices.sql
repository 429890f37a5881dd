SELECT
    parent_name, sub_name, sub_sub_name, avg(price) AS mean_price, geomean(price) AS typical_price
FROM listing_snapshots
WHERE price > 0
GROUP BY ALL
