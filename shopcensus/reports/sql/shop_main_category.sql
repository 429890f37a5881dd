WITH lines AS (
    SELECT shop_id, parent_name, sum(coalesce(omset, 0)) AS revenue
    FROM clean_item_months
    GROUP BY ALL
)
SELECT
    shop_id,
    any_value(parent_name ORDER BY revenue DESC, parent_name) AS main_category,
    max(revenue) FILTER (parent_name IS NOT NULL) AS main_revenue,
    main_revenue / nullif(sum(revenue), 0) AS main_share,
    count(parent_name) AS categories
FROM lines
GROUP BY shop_id
