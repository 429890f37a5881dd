SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    ch_m_sold_adj, growth_low, growth_high, is_outlier_m_sold
FROM outlier_flags
