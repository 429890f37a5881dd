-- Units are whole, so the rounding is done in integers.
WITH moments AS (
    SELECT
        shop_id, item_id,
        count(*) AS n,
        sum(m_sold_adj_final::HUGEINT) AS s,
        sum(m_sold_adj_final::HUGEINT * m_sold_adj_final::HUGEINT) AS q
    FROM item_seasonal_index
    GROUP BY ALL
)
SELECT
    shop_id, item_id,
    s::DOUBLE AS sum_m_sold_inyear,
    sign(s) * ((200 * abs(s) + n) // (2 * n)) / 100 AS avg_m_sold_adj_inyear,
    ((200 * (n * q - s * s) + s * s) // (2 * s * s)) / 100 AS variance
FROM moments
