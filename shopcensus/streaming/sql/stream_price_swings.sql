SELECT
    shop_id, item_id,
    min(price) AS min_price,
    max(price) AS max_price,
    round(10000 * (max_price - min_price) / max_price) / 100 AS perc_range,
    CASE WHEN perc_range > $price_range_drop THEN 'drop' ELSE 'flag' END AS severity
FROM listing_snapshots
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND price > 0
GROUP BY shop_id, item_id
HAVING perc_range >= $price_range_flag
