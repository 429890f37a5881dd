WITH stages (step_no, stage) AS (
    VALUES (1, 'monthly_sales'), (2, 'gap_month_impute'), (3, 'outlier_filter'),
        (4, 'active_item_months'), (5, 'item_price_range'), (6, 'price_anomaly_flags'),
        (7, 'clean_item_months')
), facts AS (
    SELECT 1 AS step, shop_id, item_id, yearmonth, omset FROM monthly_sales
    UNION ALL SELECT 2, shop_id, item_id, yearmonth, omset FROM gap_month_impute
    UNION ALL SELECT 3, shop_id, item_id, yearmonth, omset FROM outlier_filter
    UNION ALL SELECT 4, shop_id, item_id, yearmonth, omset FROM active_item_months
    UNION ALL SELECT 5, shop_id, item_id, yearmonth, omset FROM item_price_range
    UNION ALL SELECT 6, shop_id, item_id, yearmonth, omset FROM price_anomaly_flags
    UNION ALL SELECT 7, shop_id, item_id, yearmonth, omset FROM clean_item_months
)
SELECT
    step_no, stage,
    count(step) AS item_rows,
    count(DISTINCT (shop_id, item_id)) FILTER (step IS NOT NULL) AS listings,
    count(DISTINCT shop_id) AS shops,
    coalesce(sum(omset), 0) AS revenue
FROM stages
LEFT JOIN facts
    ON step = step_no AND shop_id IS NOT NULL AND item_id IS NOT NULL
    AND yearmonth BETWEEN $first_month AND $last_month
GROUP BY step_no, stage
