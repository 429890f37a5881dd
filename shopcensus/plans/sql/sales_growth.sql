SELECT *, m_sold_adj / nullif(lag(m_sold_adj) OVER series, 0) - 1 AS ch_m_sold_adj
FROM gap_month_impute
WINDOW series AS (
    PARTITION BY item_id
    ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, parent_name NULLS FIRST,
        sub_name NULLS FIRST, sub_sub_name NULLS FIRST, price NULLS FIRST, m_sold NULLS FIRST,
        m_sold_adj NULLS FIRST, m_sold_adj_final
)
