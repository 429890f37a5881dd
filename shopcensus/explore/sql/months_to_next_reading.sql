SELECT
    row_key.*,
    date_diff('month', scraper_timestamp, lead(scraper_timestamp) OVER listing) AS months_to_next
FROM listing_series
WINDOW listing AS (
    PARTITION BY shop_id, item_id
    ORDER BY yearmonth, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST
)
