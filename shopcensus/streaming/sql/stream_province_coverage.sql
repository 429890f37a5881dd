WITH homes AS (
    SELECT shop_id, min(provinsi) AS provinsi FROM shop_profiles GROUP BY shop_id
)
SELECT
    provinsi,
    scraper_timestamp::DATE AS scrape_date,
    count(*) AS scrapes,
    count(DISTINCT shop_id) AS shops,
    count(*) FILTER (sold IS NULL OR sold_historical IS NULL OR price IS NULL) AS incomplete
FROM utc_scrapes
LEFT JOIN homes USING (shop_id)
GROUP BY ALL
