WITH monthly_units AS (
    SELECT shop_id, item_id, yearmonth, max(m_sold_adj_final) AS units
    FROM outlier_filter
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
        AND yearmonth BETWEEN $first_month AND $last_month
    GROUP BY ALL
)
SELECT
    shop_id, item_id, yearmonth,
    units AS m_sold_adj_final,
    avg(units) OVER listing AS average_in_ayear,
    sum(units) OVER listing AS sum_m_sold_adj_final,
    count(*) OVER listing AS c_yearmonth,
    units / average_in_ayear AS seasonal_index
FROM monthly_units
WINDOW listing AS (PARTITION BY shop_id, item_id)
QUALIFY sum_m_sold_adj_final <> 0
