SELECT DISTINCT
    * EXCLUDE (m_sold, m_sold_adj, ch_m_sold_adj, is_outlier_price, is_outlier_m_sold)
FROM outlier_filter
SEMI JOIN active_items USING (shop_id, item_id)
WHERE yearmonth BETWEEN $first_month AND $last_month
