SELECT *
FROM checked_snapshots
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
    AND (sold IS NULL OR sold_historical IS NULL OR price IS NULL)
