WITH second_edition AS (
    WITH listing_snapshots AS (SELECT * EXCLUDE (origin) FROM snapshot_delivery_merge)
    SELECT * FROM ($statement_stage_sizes)
)
SELECT 1 AS edition, * FROM stage_sizes
UNION ALL
SELECT 2, * FROM second_edition
