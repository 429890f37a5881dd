SELECT
    yearmonth,
    count(*) AS item_rows,
    count(DISTINCT shop_id) AS shops,
    sum(m_sold_adj_final) AS units,
    sum(omset) AS revenue
FROM outlier_filter
GROUP BY yearmonth
