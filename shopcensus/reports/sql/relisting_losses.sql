WITH lasting AS (
    SELECT shop_id, family_id
    FROM item_seasonal_index
    JOIN relisted_item_families USING (shop_id, item_id)
    GROUP BY shop_id, family_id
    HAVING count(DISTINCT yearmonth) >= $min_months
), brief AS (
    SELECT shop_id, item_id
    FROM item_activity_flags
    JOIN relisted_item_families USING (shop_id, item_id)
    JOIN lasting USING (shop_id, family_id)
    JOIN recycled_listing_flags USING (shop_id, item_id)
    JOIN shop_identity_score USING (shop_id)
    SEMI JOIN shop_profiles USING (shop_id)
    WHERE c_yearmonth < $min_months
        AND NOT (is_seasonal_item OR is_items_not_unique OR is_parameter_3_not_inc)
), facts AS (
    SELECT DISTINCT
        shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, m_sold_adj_final
    FROM outlier_filter
    SEMI JOIN brief USING (shop_id, item_id)
    WHERE yearmonth IN $months
), lost AS (
    SELECT
        shop_id,
        sum(price * m_sold_adj_final) AS revenue,
        round(10000 * (max(price) - min(price)) / nullif(max(price), 0)) / 100 AS perc_range
    FROM facts
    GROUP BY shop_id, item_id
    HAVING perc_range <= $price_range_drop AND perc_range < $price_range_flag
        AND count(DISTINCT parent_name) <= $max_categories[1]
        AND count(DISTINCT sub_name) <= $max_categories[2]
        AND count(DISTINCT sub_sub_name) <= $max_categories[3]
)
SELECT shop_id, count(*) AS listings, sum(revenue) AS revenue
FROM lost
GROUP BY shop_id
