SELECT
    shop_id,
    sum(score_item_ganti2)::BIGINT AS pre_score_parameter_3_shop,
    2 * count(*) FILTER (is_items_not_unique) >= count(*) AS is_parameter_3_not_inc
FROM recycled_listing_flags
GROUP BY shop_id
