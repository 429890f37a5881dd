WITH traded AS (
    SELECT shop_id, item_id, yearmonth, sum(m_sold_adj_final) AS q1, sum(omset) AS r1
    FROM clean_item_months
    WHERE price > 0 AND m_sold_adj_final > 0
    GROUP BY ALL
), carried AS (
    SELECT
        shop_id, item_id,
        strftime(strptime(yearmonth, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS yearmonth,
        q1 AS q0,
        r1 AS r0
    FROM traded
), pairs AS (
    SELECT * FROM traded FULL JOIN carried USING (shop_id, item_id, yearmonth)
)
SELECT
    yearmonth,
    coalesce(sum(r1), 0) AS revenue,
    coalesce(sum(r0), 0) AS previous_revenue,
    coalesce(sum((r1 / q1 - r0 / q0) * q1), 0) AS price_effect,
    coalesce(sum((q1 - q0) * r0 / q0), 0) AS volume_effect,
    coalesce(sum(r1) FILTER (q0 IS NULL), 0) AS entry_effect,
    coalesce(-sum(r0) FILTER (q1 IS NULL), 0) AS exit_effect
FROM (SELECT unnest($months[2:]) AS yearmonth)
LEFT JOIN pairs USING (yearmonth)
GROUP BY yearmonth
