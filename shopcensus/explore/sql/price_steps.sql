SELECT row_key.*, price, lag(price) OVER listing AS previous_price
FROM listing_series
WINDOW listing AS (
    PARTITION BY shop_id, item_id
    ORDER BY yearmonth, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST
)
