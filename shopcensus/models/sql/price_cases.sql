-- The result of the price model, less the expected price.
WITH latest AS (
    SELECT DISTINCT ON (shop_id, item_id) shop_id, item_id, parent_name, yearmonth
    FROM utc_catalog
    WHERE yearmonth IS NOT NULL AND name IS NOT NULL AND parent_name IS NOT NULL
    ORDER BY scraper_timestamp DESC, name DESC, parent_name DESC
)
SELECT
    shop_id, item_id, latest.parent_name,
    CASE WHEN item_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    median(price) AS price
FROM latest
JOIN utc_scrapes USING (shop_id, item_id, yearmonth)
WHERE price > 0
GROUP BY ALL
