WITH trials AS (
    SELECT variance_limit, unnest([3, 4, 5, 6, 9]) AS min_months
    FROM (SELECT unnest([1, 2, 3.25, 5, 8])::DOUBLE AS variance_limit)
)
SELECT
    variance_limit, min_months,
    count(item_id) AS passing_items,
    count(DISTINCT shop_id) AS passing_shops,
    count(DISTINCT shop_id) FILTER (NOT is_parameter_3_not_inc) AS active_shop_count
FROM trials
LEFT JOIN item_activity_flags ON variance <= variance_limit AND c_yearmonth >= min_months
LEFT JOIN shop_identity_score USING (shop_id)
GROUP BY variance_limit, min_months
