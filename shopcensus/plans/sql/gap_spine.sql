WITH slots AS (
    SELECT shop_id, item_id, yearmonth FROM monthly_sales
    UNION ALL
    SELECT shop_id, item_id, $gap_month FROM monthly_sales GROUP BY shop_id, item_id
)
SELECT
    slots.*,
    parent_name, sub_name, sub_sub_name, price, m_sold, m_sold_adj, day_1st, days_m_sold
FROM slots
FULL JOIN monthly_sales AS estimate
    ON estimate.shop_id = slots.shop_id
    AND estimate.item_id = slots.item_id
    AND estimate.yearmonth = slots.yearmonth
