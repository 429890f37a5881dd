SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    sold30_adj, sold_adj, preprepre_m_sold, m_sold, next_m_sold
FROM monthly_sales
