SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    day_1st, days_m_sold, day_2nd, nextd_m_sold
FROM monthly_sales
