-- Each row of the spine with the whole of the row that follows it.
SELECT
    *,
    lead(spine) OVER (
        PARTITION BY item_id
        ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, parent_name NULLS FIRST,
            sub_name NULLS FIRST, sub_sub_name NULLS FIRST
    ) AS donor,
    CASE WHEN yearmonth = $gap_month THEN donor ELSE spine END AS described_by,
    round(CASE
        WHEN yearmonth = $donor_month THEN day_1st / nullif(days_m_sold, 0) * m_sold_adj
        WHEN yearmonth = $gap_month AND donor['yearmonth'] = $donor_month
            THEN (donor['days_m_sold'] - donor['day_1st']) / nullif(donor['days_m_sold'], 0)
                * donor['m_sold_adj']
        ELSE m_sold_adj
    END) + 0.0 AS m_sold_adj_final
FROM gap_spine AS spine
