WITH sound AS (
    SELECT shop_id, item_id FROM item_activity_flags WHERE is_parameter_1_2_not_app < 0
    INTERSECT
    SELECT shop_id, item_id FROM recycled_listing_flags WHERE NOT is_items_not_unique
)
SELECT shop_id, item_id FROM active_shops LEFT JOIN sound USING (shop_id) WHERE is_active_shop
