WITH quartiles AS (
    SELECT
        parent_name, sub_name, sub_sub_name, yearmonth,
        count(*) AS item_rows,
        quantile_cont(price, [0.25, 0.75]) AS p,
        quantile_cont(ch_m_sold_adj, [0.25, 0.75]) AS g
    FROM sales_growth
    GROUP BY ALL
)
SELECT
    * EXCLUDE (p, g),
    p[1] AS price_q1,
    p[2] AS price_q3,
    p[1] - $fence_iqrs * (p[2] - p[1]) AS price_low,
    p[2] + $fence_iqrs * (p[2] - p[1]) AS price_high,
    g[1] AS growth_q1,
    g[2] AS growth_q3,
    g[1] - $fence_iqrs * (g[2] - g[1]) AS growth_low,
    g[2] + $fence_iqrs * (g[2] - g[1]) AS growth_high
FROM quartiles
