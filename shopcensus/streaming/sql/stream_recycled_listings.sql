WITH so_far AS (
    SELECT
        shop_id, item_id, scraper_timestamp,
        count(DISTINCT name) OVER listing AS titles,
        count(DISTINCT sub_name) OVER listing AS subs,
        count(DISTINCT sub_sub_name) OVER listing AS leaves
    FROM utc_catalog
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
    WINDOW listing AS (PARTITION BY shop_id, item_id ORDER BY scraper_timestamp)
)
SELECT
    shop_id, item_id,
    max(titles) AS c_name,
    max(subs) AS c_sub_name,
    max(leaves) AS c_sub_sub_name,
    min(scraper_timestamp) AS recycled_at
FROM so_far
WHERE titles >= $recycled_titles
    AND subs >= $recycled_categories[2]
    AND leaves >= $recycled_categories[3]
GROUP BY shop_id, item_id
