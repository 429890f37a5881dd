SELECT
    *,
    NOT EXISTS (SELECT 1 FROM shop_profiles WHERE shop_id = scraped.shop_id) AS lacks_profile
FROM busiest_shops AS scraped
