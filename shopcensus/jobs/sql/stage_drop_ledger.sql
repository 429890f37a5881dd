-- Every row of a stage's source with the first rule that it breaks, counted per stage and rule.
WITH dated AS (
    SELECT
        *,
        CASE
            WHEN shop_id IS NULL OR item_id IS NULL OR yearmonth IS NULL THEN 'null_key'
            WHEN yearmonth NOT BETWEEN $first_month AND $last_month THEN 'outside_period'
        END AS undated
    FROM outlier_filter
), fates(stage, broken) AS (
    SELECT 'monthly_rollup', verdict FROM counter_reconcile
    UNION ALL
    SELECT
        'outlier_filter',
        CASE
            WHEN is_outlier_price THEN 'price_outlier'
            WHEN is_outlier_m_sold THEN 'growth_outlier'
        END
    FROM outlier_flags
    UNION ALL
    SELECT 'item_seasonal_index', coalesce(undated, if(kept IS NULL, 'zero_mean', NULL))
    FROM dated
    LEFT JOIN (SELECT DISTINCT shop_id, item_id, true AS kept FROM item_seasonal_index)
        USING (shop_id, item_id)
    UNION ALL
    SELECT
        'listing_variants',
        CASE
            WHEN shop_id IS NULL OR item_id IS NULL OR scraper_timestamp IS NULL THEN 'null_key'
            WHEN kept IS NULL THEN 'no_sales'
        END
    FROM listing_catalog
    LEFT JOIN (SELECT DISTINCT shop_id, item_id, true AS kept FROM outlier_filter)
        USING (shop_id, item_id)
    UNION ALL
    SELECT 'active_item_months', coalesce(undated, if(kept IS NULL, 'inactive', NULL))
    FROM dated LEFT JOIN (SELECT *, true AS kept FROM active_items) USING (shop_id, item_id)
), rules(stage, names) AS (
    VALUES
        ('monthly_rollup', ['no_counter', 'not_positive']),
        ('outlier_filter', ['price_outlier', 'growth_outlier']),
        ('item_seasonal_index', ['null_key', 'outside_period', 'zero_mean']),
        ('listing_variants', ['null_key', 'no_sales']),
        ('active_item_months', ['null_key', 'outside_period', 'inactive'])
), sole_rules(stage, rule, rows_in, rows_out) AS (
    SELECT 'gap_month_impute', 'no_estimate', count(*), (SELECT count(*) FROM gap_month_impute)
    FROM gap_spine
    UNION ALL
    SELECT 'item_price_range', 'price_range', count(*), (SELECT count(*) FROM item_price_range)
    FROM shop_revenue_variance
    UNION ALL
    SELECT
        'price_anomaly_flags', 'category_drift', count(*),
        (SELECT count(*) FROM price_anomaly_flags)
    FROM item_price_range
    UNION ALL
    SELECT 'clean_item_months', 'price_anomaly', count(*), (SELECT count(*) FROM clean_item_months)
    FROM price_anomaly_flags
)
SELECT
    listed.stage, rule,
    count(fates.stage) AS rows_in,
    count(*) FILTER (broken = rule) AS rows_dropped
FROM (SELECT stage, unnest(names) AS rule FROM rules) AS listed
LEFT JOIN fates ON fates.stage = listed.stage
GROUP BY ALL
UNION ALL
SELECT stage, rule, rows_in, rows_in - rows_out FROM sole_rules
