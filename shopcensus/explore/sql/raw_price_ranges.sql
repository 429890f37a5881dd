SELECT
    shop_id, item_id,
    round(10000 * (max(price) - min(price)) / nullif(max(price), 0)) / 100 AS perc_range
FROM listing_snapshots
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY ALL
