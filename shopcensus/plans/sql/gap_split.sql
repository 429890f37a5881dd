SELECT shop_id, item_id, yearmonth, m_sold_adj, m_sold_adj_final FROM spine_with_donors
