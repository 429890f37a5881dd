SELECT
    shop_id, yearmonth, count(m_sold_adj) AS estimates, sum(m_sold_adj) AS units,
    sum(omset) AS revenue
FROM listing_series
GROUP BY ALL
