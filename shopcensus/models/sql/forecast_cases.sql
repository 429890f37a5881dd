-- The result of the units forecast, less the forecast.
SELECT
    shop_id, item_id,
    max(units) FILTER (opens = '2020-12-01') AS last_units,
    max(units) FILTER (opens = '2021-01-01') AS actual_units
FROM observed_units
GROUP BY shop_id, item_id
HAVING last_units IS NOT NULL
