WITH without_june AS (
    SELECT * EXCLUDE (yearmonth, counter) FROM utc_scrapes WHERE yearmonth IS DISTINCT FROM '202006'
), trial AS (
    WITH listing_snapshots AS (SELECT * FROM without_june)
    SELECT shop_id, item_id, round((days_m_sold - day_1st) / days_m_sold * m_sold_adj) AS imputed
    FROM ($statement_monthly_sales)
    WHERE yearmonth = '202007'
    QUALIFY count(*) OVER (PARTITION BY shop_id, item_id) = 1 AND m_sold_adj IS NOT NULL
), truth AS (
    SELECT shop_id, item_id, parent_name, m_sold_adj AS actual
    FROM monthly_sales
    WHERE yearmonth = '202006'
    QUALIFY count(*) OVER (PARTITION BY shop_id, item_id) = 1 AND m_sold_adj IS NOT NULL
)
SELECT
    parent_name,
    count(*) AS listings,
    sum(actual) AS actual_units,
    sum(imputed) AS imputed_units,
    avg(abs(imputed - actual)) AS mean_abs_error
FROM truth
JOIN trial USING (shop_id, item_id)
GROUP BY parent_name
