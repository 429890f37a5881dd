WITH titles AS (
    SELECT shop_id, item_id, any_value(name ORDER BY scraper_timestamp DESC, name DESC) AS name
    FROM utc_catalog
    WHERE scraper_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM listing_peaks LEFT JOIN titles USING (shop_id, item_id)
