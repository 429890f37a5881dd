WITH by_month AS (
    SELECT *, sum(omset) OVER (PARTITION BY shop_id, yearmonth) AS omset_bulanan
    FROM price_anomaly_flags
), means AS (
    SELECT shop_id, sum(omset_bulanan) / count(DISTINCT yearmonth) AS avg_new
    FROM by_month
    GROUP BY shop_id
)
SELECT
    *,
    omset_bulanan / nullif(avg_new, 0) AS seasonal_ratio_new,
    round(var_pop(seasonal_ratio_new) OVER (PARTITION BY shop_id) + 1e-13, 5) AS var_omset_new
FROM by_month
JOIN means USING (shop_id)
