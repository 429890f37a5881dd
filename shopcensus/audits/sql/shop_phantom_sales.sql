WITH repaired_scrapes AS (
    SELECT
        s.* EXCLUDE (yearmonth, counter) REPLACE (
            if(sold > repaired_counter, repaired_counter, sold) AS sold,
            coalesce(repaired_counter, sold_historical) AS sold_historical
        )
    FROM utc_scrapes AS s
    LEFT JOIN (SELECT *, true AS usable FROM counter_repair WHERE repaired_counter != counter) AS r
        ON r.shop_id = s.shop_id
        AND r.item_id = s.item_id
        AND r.scraper_timestamp = s.scraper_timestamp
        AND r.usable = (s.counter > 0)
), repaired AS (
    WITH listing_snapshots AS (SELECT * FROM repaired_scrapes)
    SELECT * FROM ($statement_monthly_sales)
), sides AS (
    SELECT *, true AS is_raw FROM monthly_sales
    UNION ALL
    SELECT *, false FROM repaired
)
SELECT
    shop_id,
    sum(m_sold_adj) FILTER (is_raw) AS raw_units,
    sum(omset) FILTER (is_raw) AS raw_revenue,
    sum(m_sold_adj) FILTER (NOT is_raw) AS repaired_units,
    sum(omset) FILTER (NOT is_raw) AS repaired_revenue,
    1 - repaired_revenue / nullif(raw_revenue, 0) AS phantom_share
FROM sides
WHERE shop_id IS NOT NULL AND yearmonth BETWEEN $first_month AND $last_month
GROUP BY shop_id
