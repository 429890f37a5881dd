WITH unsigned_zeros AS (
    SELECT * REPLACE (price + 0.0 AS price) FROM listing_snapshots
), cells AS (
    SELECT 'listing_snapshots' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM unsigned_zeros)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'listing_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listing_catalog)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'shop_profiles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_profiles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name, column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (replace(cell, ' ', '') = '') AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    count(*) - CASE table_name
        WHEN 'listing_snapshots' THEN (SELECT count(DISTINCT t) FROM listing_snapshots AS t)
        WHEN 'listing_catalog' THEN (SELECT count(DISTINCT t) FROM listing_catalog AS t)
        ELSE (SELECT count(DISTINCT t) FROM shop_profiles AS t)
    END AS repeated_rows
FROM cells
GROUP BY table_name, column_name
