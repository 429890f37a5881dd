WITH passed AS (
    SELECT shop_id, 'scraped' AS test FROM listing_snapshots
    UNION SELECT shop_id, 'no_sales' FROM monthly_rollup
    UNION SELECT shop_id, 'no_clean_months' FROM outlier_filter WHERE yearmonth IN $months
    UNION SELECT shop_id, 'zero_units' FROM shop_activity_score
    UNION SELECT shop_id, 'no_steady_item' FROM shop_activity_score WHERE NOT is_p1_p2_not_inc
    UNION SELECT shop_id, 'not_in_catalog' FROM shop_identity_score
    UNION SELECT shop_id, 'recycled_listings' FROM shop_identity_score
        WHERE NOT is_parameter_3_not_inc
    UNION SELECT shop_id, 'no_active_item' FROM active_item_months
    UNION SELECT shop_id, 'price_or_category' FROM clean_item_months
    UNION SELECT shop_id, 'no_profile' FROM shop_profiles
), shops AS (
    SELECT shop_id, list(test) AS tests FROM passed WHERE shop_id IS NOT NULL GROUP BY shop_id
)
SELECT
    shop_id,
    [
        test FOR test IN [
            'no_sales', 'no_clean_months', 'zero_units', 'no_steady_item', 'not_in_catalog',
            'recycled_listings', 'no_active_item', 'price_or_category', 'no_profile', 'listed'
        ] IF NOT list_contains(tests, test)
    ][1] AS reason
FROM shops
WHERE list_contains(tests, 'scraped')
