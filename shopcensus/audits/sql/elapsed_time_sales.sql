WITH pieces AS (
    SELECT
        *,
        unnest(generate_series(
            date_trunc('month', previous_timestamp), scraper_timestamp, INTERVAL 1 MONTH
        )) AS opens
    FROM counter_readings
), measured AS (
    SELECT
        *,
        epoch_us(least(scraper_timestamp, opens + INTERVAL 1 MONTH))
            - epoch_us(greatest(previous_timestamp, opens)) AS micros,
        micros / (epoch_us(scraper_timestamp) - epoch_us(previous_timestamp)) AS share
    FROM pieces
)
SELECT
    shop_id, item_id,
    strftime(opens, '%Y%m') AS yearmonth,
    sum(greatest(counter - previous_counter, 0) * share) AS units,
    sum(micros) / 86400e6 AS covered_days
FROM measured
WHERE micros > 0
GROUP BY ALL
