WITH observations AS (
    SELECT DISTINCT ON (shop_id, item_id, scraper_timestamp) *
    FROM utc_catalog
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
    ORDER BY name DESC NULLS LAST, parent_name DESC NULLS LAST, sub_name DESC NULLS LAST,
        sub_sub_name DESC NULLS LAST
), islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY shop_id, item_id ORDER BY scraper_timestamp)
        - row_number() OVER (
            PARTITION BY shop_id, item_id, name, parent_name, sub_name, sub_sub_name
            ORDER BY scraper_timestamp
        ) AS island
    FROM observations
)
SELECT
    shop_id, item_id,
    row_number() OVER listing AS spell_no,
    name, parent_name, sub_name, sub_sub_name,
    min(scraper_timestamp) AS valid_from,
    lead(min(scraper_timestamp)) OVER listing AS valid_to,
    count(*) AS observations
FROM islands
GROUP BY shop_id, item_id, name, parent_name, sub_name, sub_sub_name, island
WINDOW listing AS (PARTITION BY shop_id, item_id ORDER BY min(scraper_timestamp))
