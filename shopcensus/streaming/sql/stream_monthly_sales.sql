SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    price, m_sold, m_sold_adj, omset
FROM monthly_sales
