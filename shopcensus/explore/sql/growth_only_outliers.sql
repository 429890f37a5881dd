SELECT shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name, m_sold_adj, ch_m_sold_adj
FROM outlier_rejects
WHERE NOT is_outlier_price
