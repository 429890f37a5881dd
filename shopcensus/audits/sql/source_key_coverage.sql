WITH sightings AS (
    SELECT shop_id, item_id, 'snapshots' AS source FROM listing_snapshots
    UNION
    SELECT shop_id, item_id, 'catalog' FROM listing_catalog
), listings AS (
    SELECT shop_id, item_id, CASE count(*) WHEN 2 THEN 'both' ELSE min(source) END AS source
    FROM sightings
    GROUP BY shop_id, item_id
), profiled AS (
    SELECT shop_id, count(*) AS profile_rows, count(DISTINCT profile) AS distinct_profiles
    FROM shop_profiles AS profile
    GROUP BY shop_id
)
SELECT
    shop_id,
    count(item_id) FILTER (source = 'both') AS items_in_both,
    count(item_id) FILTER (source = 'snapshots') AS items_only_snapshots,
    count(item_id) FILTER (source = 'catalog') AS items_only_catalog,
    coalesce(max(profile_rows), 0) AS profile_rows,
    coalesce(max(distinct_profiles), 0) AS distinct_profiles
FROM listings
FULL JOIN profiled USING (shop_id)
WHERE shop_id IS NOT NULL
GROUP BY ALL
