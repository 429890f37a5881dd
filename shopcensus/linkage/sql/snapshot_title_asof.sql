WITH titles AS (
    SELECT shop_id, item_id, scraper_timestamp AS title_timestamp, max(name) AS name
    FROM utc_catalog
    WHERE name IS NOT NULL AND scraper_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT s.shop_id, s.item_id, scraper_timestamp, sold_historical, price, name, title_timestamp
FROM utc_scrapes AS s
ASOF LEFT JOIN titles
    ON titles.shop_id = s.shop_id
    AND titles.item_id = s.item_id
    AND title_timestamp <= scraper_timestamp
