SELECT
    row_key.*, m_sold_adj,
    avg(m_sold_adj) OVER listing AS mean_units,
    var_pop(m_sold_adj) OVER listing AS units_variance
FROM listing_series
WINDOW listing AS (PARTITION BY shop_id, item_id)
