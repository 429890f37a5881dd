SELECT
    shop_id, yearmonth,
    count(*) AS c_item_id,
    sum(m_sold_adj_final) AS sum_m_sold_monthly,
    sum(omset) AS sum_omset_monthly
FROM active_item_months
GROUP BY ALL
