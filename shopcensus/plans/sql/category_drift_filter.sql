SELECT *, count(DISTINCT COLUMNS('.*_name')) OVER (PARTITION BY shop_id, item_id) AS "c_\0"
FROM active_item_months
QUALIFY c_parent_name <= $max_categories[1]
    AND c_sub_name <= $max_categories[2]
    AND c_sub_sub_name <= $max_categories[3]
