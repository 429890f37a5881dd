WITH nodes AS (
    SELECT
        yearmonth,
        (3 - bit_count(grouping(parent_name, sub_name, sub_sub_name)))::INT AS depth,
        parent_name, sub_name, sub_sub_name,
        count(DISTINCT shop_id) AS shops,
        count(DISTINCT (shop_id, item_id)) AS listings,
        sum(m_sold_adj_final) AS units,
        sum(coalesce(omset, 0)) AS revenue
    FROM outlier_filter
    WHERE yearmonth IN $months
    GROUP BY yearmonth, ROLLUP (parent_name, sub_name, sub_sub_name)
)
SELECT node.*, node.revenue / nullif(above.revenue, 0) AS revenue_share
FROM nodes AS node
LEFT JOIN nodes AS above
    ON above.yearmonth = node.yearmonth
    AND above.depth = node.depth - 1
    AND (above.depth < 1 OR above.parent_name IS NOT DISTINCT FROM node.parent_name)
    AND (above.depth < 2 OR above.sub_name IS NOT DISTINCT FROM node.sub_name)
