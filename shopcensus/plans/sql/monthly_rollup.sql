WITH selling AS (
    SELECT
        *,
        date_trunc('month', scraper_timestamp) AS opens,
        (epoch_us(scraper_timestamp) - epoch_us(opens)) // 1000000 AS whole_seconds,
        median(price) OVER (PARTITION BY shop_id, item_id, yearmonth) AS month_price
    FROM utc_scrapes
    WHERE counter > 0
)
SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    max(sold) AS sold30_adj,
    max(counter) AS sold_adj,
    min(opens) + to_seconds(((2 * sum(whole_seconds) + count(*)) // (2 * count(*)))::BIGINT)
        AS scraper_timestamp,
    any_value(month_price) AS price
FROM selling
GROUP BY ALL
