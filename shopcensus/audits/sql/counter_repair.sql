-- The fit at a reading is the greatest, over all first readings up to it, of the least upper median
-- of a span from there that holds the reading.
WITH numbered AS (
    SELECT
        shop_id, item_id, scraper_timestamp, counter,
        count(*) FILTER (
            previous_counter IS NULL
            OR (2 * counter <= previous_counter AND (next_counter >= previous_counter) IS NOT TRUE)
        ) OVER (PARTITION BY shop_id, item_id ORDER BY scraper_timestamp) AS run_no
    FROM counter_readings
), runs AS (
    SELECT
        shop_id, item_id, run_no,
        list(counter ORDER BY scraper_timestamp) AS counters,
        list(scraper_timestamp ORDER BY scraper_timestamp) AS times
    FROM numbered
    GROUP BY ALL
), spans AS (
    SELECT *, unnest(generate_series(opening, len(counters))) AS closing
    FROM (SELECT *, unnest(generate_series(1, len(counters))) AS opening FROM runs)
), least_medians AS (
    SELECT
        shop_id, item_id,
        times[closing] AS scraper_timestamp,
        counters[closing] AS counter,
        run_no,
        min(list_sort(counters[opening:closing])[(closing - opening + 1) // 2 + 1])
            OVER (PARTITION BY shop_id, item_id, run_no, opening ORDER BY closing DESC) AS median
    FROM spans
)
SELECT
    shop_id, item_id, scraper_timestamp, counter, run_no,
    max(median) AS repaired_counter,
    max(median) - lag(max(median))
        OVER (PARTITION BY shop_id, item_id, run_no ORDER BY scraper_timestamp) AS units
FROM least_medians
GROUP BY shop_id, item_id, scraper_timestamp, counter, run_no
