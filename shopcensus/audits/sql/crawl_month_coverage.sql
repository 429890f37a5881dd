WITH keyed AS (
    SELECT shop_id, item_id, date_trunc('month', scraper_timestamp) AS seen_in
    FROM utc_scrapes
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND scraper_timestamp IS NOT NULL
), lives AS (
    SELECT min(seen_in) AS first_seen, max(seen_in) AS last_seen
    FROM keyed
    GROUP BY shop_id, item_id
), calendar AS (
    SELECT unnest(generate_series(min(seen_in), max(seen_in), INTERVAL 1 MONTH)) AS opens FROM keyed
), counts AS (
    SELECT
        strftime(opens, '%Y%m') AS yearmonth,
        (SELECT count(*) FROM keyed WHERE seen_in = opens) AS scrapes,
        (SELECT count(DISTINCT keyed) FROM keyed WHERE seen_in = opens) AS listings_seen,
        (SELECT count(*) FROM lives WHERE opens BETWEEN first_seen AND last_seen)
            AS listings_expected
    FROM calendar
)
SELECT
    *,
    listings_seen / nullif(listings_expected, 0) AS coverage,
    coalesce(coverage < 0.5, true) AS is_gap
FROM counts
