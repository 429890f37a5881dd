WITH variants AS (
    SELECT DISTINCT * EXCLUDE (scraper_timestamp, yearmonth)
    FROM utc_catalog AS entry
    SEMI JOIN outlier_filter USING (shop_id, item_id)
    WHERE NOT list_contains($catalog_excluded_months::VARCHAR[], entry.yearmonth)
), counts AS (
    SELECT shop_id, item_id, count(DISTINCT COLUMNS('.*name')) AS "c_\0"
    FROM variants
    GROUP BY shop_id, item_id
)
SELECT * FROM variants JOIN counts USING (shop_id, item_id)
