-- The small addend lifts a value that is mathematically on a half clear of floating-point noise.
WITH shops AS (
    SELECT shop_id, round(var_pop(seasonal_index) + 1e-13, 2) AS variance
    FROM shop_seasonal_index
    GROUP BY shop_id
)
SELECT * FROM active_item_months JOIN shops USING (shop_id)
