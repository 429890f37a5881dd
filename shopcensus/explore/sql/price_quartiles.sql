SELECT
    row_key.*, price,
    quantile_cont(price, 0.25) OVER listing AS q_1,
    quantile_cont(price, 0.5) OVER listing AS q_2,
    quantile_cont(price, 0.75) OVER listing AS q_3
FROM listing_series
WINDOW listing AS (PARTITION BY shop_id, item_id)
