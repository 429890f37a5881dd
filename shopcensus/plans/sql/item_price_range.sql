WITH spreads AS (
    SELECT
        shop_id, item_id,
        max(price) AS max_price,
        min(price) AS min_price,
        quantile_cont(price, 0.75) AS q_3,
        quantile_cont(price, 0.5) AS q_2,
        quantile_cont(price, 0.25) AS q_1,
        round(10000 * (max(price) - min(price)) / nullif(max(price), 0)) / 100 AS perc_range
    FROM shop_revenue_variance
    GROUP BY shop_id, item_id
)
SELECT *
FROM shop_revenue_variance
JOIN spreads USING (shop_id, item_id)
WHERE perc_range <= $price_range_drop
