-- The result of the category model, less the prediction.
SELECT DISTINCT ON (shop_id, item_id)
    shop_id, item_id, parent_name,
    CASE
        WHEN coalesce(parent_name, '') = '' THEN 'unlabelled'
        WHEN item_id % 5 = 0 THEN 'test'
        ELSE 'train'
    END AS split
FROM utc_catalog
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND yearmonth IS NOT NULL AND name IS NOT NULL
ORDER BY scraper_timestamp DESC, name DESC, parent_name DESC NULLS LAST
