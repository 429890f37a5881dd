WITH scraped AS (
    SELECT DISTINCT shop_id, item_id
    FROM listing_snapshots
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
), selling AS (
    SELECT DISTINCT shop_id, item_id, true AS sells FROM monthly_rollup
), clean AS (
    SELECT DISTINCT shop_id, item_id, true AS is_clean
    FROM outlier_filter
    WHERE yearmonth IN $months
), identified AS (
    SELECT DISTINCT shop_id, item_id, is_items_not_unique FROM recycled_listing_flags
), active AS (
    SELECT *, true AS is_active FROM active_items
), ranged AS (
    SELECT DISTINCT shop_id, item_id, perc_range FROM item_price_range
), flagged AS (
    SELECT DISTINCT shop_id, item_id, is_price_anom FROM price_anomaly_flags
)
SELECT
    shop_id, item_id,
    CASE
        WHEN sells IS NULL THEN 'no_sales'
        WHEN is_clean IS NULL THEN 'no_clean_months'
        WHEN is_seasonal_item IS NULL THEN 'zero_units'
        WHEN is_seasonal_item THEN 'seasonal'
        WHEN is_count_yearmonth_not_app THEN 'too_few_months'
        WHEN is_items_not_unique IS NULL THEN 'not_in_catalog'
        WHEN is_items_not_unique THEN 'recycled'
        WHEN is_active IS NULL THEN 'shop_inactive'
        WHEN perc_range IS NULL THEN 'price_range'
        WHEN is_price_anom IS NULL THEN 'category_drift'
        WHEN is_price_anom THEN 'price_anomaly'
        ELSE 'counted'
    END AS reason
FROM scraped
LEFT JOIN selling USING (shop_id, item_id)
LEFT JOIN clean USING (shop_id, item_id)
LEFT JOIN item_activity_flags USING (shop_id, item_id)
LEFT JOIN identified USING (shop_id, item_id)
LEFT JOIN active USING (shop_id, item_id)
LEFT JOIN ranged USING (shop_id, item_id)
LEFT JOIN flagged USING (shop_id, item_id)
