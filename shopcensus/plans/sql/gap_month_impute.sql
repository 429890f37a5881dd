WITH filled AS (
    SELECT
        shop_id, item_id,
        described_by.parent_name, described_by.sub_name, described_by.sub_sub_name,
        yearmonth, described_by.price, m_sold, m_sold_adj, m_sold_adj_final
    FROM spine_with_donors
    WHERE $gap_month IS NOT NULL
    UNION ALL
    SELECT
        shop_id, item_id, parent_name, sub_name, sub_sub_name,
        yearmonth, price, m_sold, m_sold_adj, m_sold_adj
    FROM monthly_sales
    WHERE $gap_month IS NULL
)
SELECT *, price * m_sold_adj_final AS omset
FROM filled
WHERE m_sold_adj_final IS NOT NULL
