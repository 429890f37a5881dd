-- The result of the gap model, less the imputed units.
WITH enclosed AS (
    SELECT
        shop_id, item_id,
        earlier.opens + INTERVAL 1 MONTH AS opens,
        (earlier.units + later.units) / 2 AS neighbour_mean
    FROM observed_units AS earlier
    JOIN observed_units AS later USING (shop_id, item_id)
    WHERE later.opens = earlier.opens + INTERVAL 2 MONTH
)
SELECT
    shop_id, item_id,
    strftime(opens, '%Y%m') AS yearmonth,
    CASE WHEN units IS NULL THEN 'gap' WHEN item_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    neighbour_mean,
    units AS actual_units
FROM enclosed
LEFT JOIN observed_units USING (shop_id, item_id, opens)
