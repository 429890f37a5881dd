SELECT
    shop_id, item_id, scraper_timestamp, sold, sold_historical,
    counter AS pre_sold_adj,
    CASE
        WHEN counter IS NULL THEN 'no_counter'
        WHEN counter <= 0 THEN 'not_positive'
        WHEN counter <> sold_historical THEN 'raised'
        ELSE 'kept'
    END AS verdict
FROM utc_scrapes
