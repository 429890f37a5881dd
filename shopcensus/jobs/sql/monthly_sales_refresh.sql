WITH refreshed AS (
    WITH listing_snapshots AS (SELECT * EXCLUDE (origin) FROM snapshot_delivery_merge)
    SELECT * FROM ($statement_monthly_sales)
), sides AS (
    SELECT *, true AS is_old FROM monthly_sales
    UNION ALL
    SELECT *, false FROM refreshed
)
SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_old) THEN 'delete' ELSE 'insert' END
        AS change,
    max(m_sold_adj) FILTER (is_old) AS old_units,
    max(m_sold_adj) FILTER (NOT is_old) AS new_units,
    max(omset) FILTER (is_old) AS old_omset,
    max(omset) FILTER (NOT is_old) AS new_omset
FROM sides
GROUP BY ALL
HAVING count(*) = 1 OR old_units IS DISTINCT FROM new_units OR old_omset IS DISTINCT FROM new_omset
