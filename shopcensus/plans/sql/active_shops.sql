SELECT *, NOT (is_p1_p2_not_inc OR is_parameter_3_not_inc) AS is_active_shop
FROM shop_activity_score
JOIN shop_identity_score USING (shop_id)
