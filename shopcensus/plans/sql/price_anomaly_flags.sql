WITH counts AS (
    SELECT shop_id, item_id, count(DISTINCT COLUMNS('.*_name')) AS "c_\0"
    FROM item_price_range
    GROUP BY shop_id, item_id
)
SELECT *, perc_range >= $price_range_flag AS is_price_anom
FROM item_price_range
JOIN counts USING (shop_id, item_id)
WHERE c_parent_name <= $max_categories[1]
    AND c_sub_name <= $max_categories[2]
    AND c_sub_sub_name <= $max_categories[3]
