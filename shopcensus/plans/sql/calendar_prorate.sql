SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    m_sold, next_m_sold, m_sold_adj
FROM monthly_sales
