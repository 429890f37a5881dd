SELECT row_key.*, price, min(price) OVER listing AS min_price, max(price) OVER listing AS max_price
FROM listing_series
WINDOW listing AS (PARTITION BY shop_id, item_id)
