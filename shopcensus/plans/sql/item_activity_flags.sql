SELECT DISTINCT
    shop_id, item_id, variance, c_yearmonth, average_in_ayear,
    variance > $max_seasonal_variance AS is_seasonal_item,
    c_yearmonth < $min_months AS is_count_yearmonth_not_app,
    2 * is_seasonal_item::BIGINT - 1 AS score_seasonal_item,
    2 * is_count_yearmonth_not_app::BIGINT - 1 AS score_yearmonth,
    greatest(score_seasonal_item, score_yearmonth) AS is_parameter_1_2_not_app
FROM item_seasonal_profile
