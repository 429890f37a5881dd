SELECT row_key.*, count(DISTINCT COLUMNS('.*_name')) OVER (PARTITION BY shop_id, item_id) AS "c_\0"
FROM listing_series
