SELECT *
FROM listing_catalog
ANTI JOIN catalog_delivery USING (shop_id, item_id, scraper_timestamp)
UNION ALL
SELECT DISTINCT *
FROM catalog_delivery
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
