WITH refreshed AS (
    WITH listing_snapshots AS (SELECT * EXCLUDE (origin) FROM snapshot_delivery_merge)
    SELECT * FROM ($statement_directory_shops)
)
SELECT
    shop_id,
    CASE
        WHEN was.umkm IS NULL THEN 'entered'
        WHEN refreshed.umkm IS NULL THEN 'left'
        WHEN was.umkm <> refreshed.umkm THEN 'tier_changed'
        WHEN was.num_item <> refreshed.num_item
            OR abs(refreshed.annual_turnover - was.annual_turnover) * 1e9 > abs(was.annual_turnover)
            THEN 'revised'
        ELSE 'same'
    END AS change,
    was.num_item AS old_num_item,
    refreshed.num_item AS new_num_item,
    was.annual_turnover AS old_turnover,
    refreshed.annual_turnover AS new_turnover,
    was.umkm AS old_umkm,
    refreshed.umkm AS new_umkm
FROM directory_shops AS was
FULL JOIN refreshed USING (shop_id)
