SELECT * FROM (
    SELECT 1, 'monthly_rollup', count(*), count(DISTINCT shop_id) FROM monthly_rollup
    UNION ALL
    SELECT 2, 'monthly_sales', count(*), count(DISTINCT shop_id) FROM monthly_sales
    UNION ALL
    SELECT 3, 'gap_month_impute', count(*), count(DISTINCT shop_id) FROM gap_month_impute
    UNION ALL
    SELECT 4, 'outlier_filter', count(*), count(DISTINCT shop_id) FROM outlier_filter
    UNION ALL
    SELECT 5, 'item_seasonal_index', count(*), count(DISTINCT shop_id) FROM item_seasonal_index
    UNION ALL
    SELECT 6, 'item_seasonal_variance', count(*), count(DISTINCT shop_id) FROM item_seasonal_variance
    UNION ALL
    SELECT 7, 'item_seasonal_profile', count(*), count(DISTINCT shop_id) FROM item_seasonal_profile
    UNION ALL
    SELECT 8, 'item_activity_flags', count(*), count(DISTINCT shop_id) FROM item_activity_flags
    UNION ALL
    SELECT 9, 'shop_activity_score', count(*), count(DISTINCT shop_id) FROM shop_activity_score
    UNION ALL
    SELECT 10, 'listing_variants', count(*), count(DISTINCT shop_id) FROM listing_variants
    UNION ALL
    SELECT 11, 'recycled_listing_flags', count(*), count(DISTINCT shop_id) FROM recycled_listing_flags
    UNION ALL
    SELECT 12, 'shop_identity_score', count(*), count(DISTINCT shop_id) FROM shop_identity_score
    UNION ALL
    SELECT 13, 'active_shops', count(*), count(DISTINCT shop_id) FROM active_shops
    UNION ALL
    SELECT 14, 'active_items', count(*), count(DISTINCT shop_id) FROM active_items
    UNION ALL
    SELECT 15, 'active_item_months', count(*), count(DISTINCT shop_id) FROM active_item_months
    UNION ALL
    SELECT 16, 'shop_monthly_revenue', count(*), count(DISTINCT shop_id) FROM shop_monthly_revenue
    UNION ALL
    SELECT 17, 'shop_seasonal_index', count(*), count(DISTINCT shop_id) FROM shop_seasonal_index
    UNION ALL
    SELECT 18, 'shop_revenue_variance', count(*), count(DISTINCT shop_id) FROM shop_revenue_variance
    UNION ALL
    SELECT 19, 'item_price_range', count(*), count(DISTINCT shop_id) FROM item_price_range
    UNION ALL
    SELECT 20, 'price_anomaly_flags', count(*), count(DISTINCT shop_id) FROM price_anomaly_flags
    UNION ALL
    SELECT 21, 'shop_revenue_volatility', count(*), count(DISTINCT shop_id) FROM shop_revenue_volatility
    UNION ALL
    SELECT 22, 'clean_item_months', count(*), count(DISTINCT shop_id) FROM clean_item_months
    UNION ALL
    SELECT 23, 'shop_directory', count(*), count(DISTINCT shop_id) FROM shop_directory
) AS sizes(stage_no, stage, row_count, shops)
