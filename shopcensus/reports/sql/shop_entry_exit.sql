WITH shops AS (
    SELECT list(DISTINCT yearmonth) AS sold_in
    FROM outlier_filter
    WHERE shop_id IS NOT NULL AND yearmonth IS NOT NULL AND m_sold_adj_final > 0
    GROUP BY shop_id
), states AS (
    SELECT
        yearmonth,
        list_contains(sold_in, yearmonth) AS sells,
        list_contains(sold_in, strftime(strptime(yearmonth, '%Y%m') - INTERVAL 1 DAY, '%Y%m'))
            AS sold_before,
        list_min(sold_in) = yearmonth AS is_new
    FROM (SELECT unnest($months) AS yearmonth)
    LEFT JOIN shops ON list_min(sold_in) <= yearmonth
)
SELECT
    yearmonth,
    count(*) FILTER (sells) AS selling,
    count(*) FILTER (sells AND sold_before) AS continuing,
    count(*) FILTER (is_new) AS entering,
    selling - continuing - entering AS resuming,
    count(*) FILTER (sold_before AND NOT sells) AS stopping
FROM states
GROUP BY yearmonth
