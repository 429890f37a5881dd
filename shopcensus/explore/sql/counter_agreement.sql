SELECT row_key.*, m_sold, sold30_adj, m_sold / nullif(sold30_adj, 0) AS agreement
FROM listing_series
