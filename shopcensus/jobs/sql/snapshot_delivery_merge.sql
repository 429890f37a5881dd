WITH accepted AS (
    SELECT DISTINCT *
    FROM snapshot_delivery
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
), merged AS (
    SELECT *, 'stored' AS origin
    FROM listing_snapshots ANTI JOIN accepted USING (shop_id, item_id, scraper_timestamp)
    UNION ALL
    SELECT *, 'replaced'
    FROM accepted SEMI JOIN listing_snapshots USING (shop_id, item_id, scraper_timestamp)
    UNION ALL
    SELECT *, 'inserted'
    FROM accepted ANTI JOIN listing_snapshots USING (shop_id, item_id, scraper_timestamp)
)
SELECT * REPLACE (make_timestamp(epoch_us(scraper_timestamp)) AS scraper_timestamp) FROM merged
