WITH homes AS (
    SELECT shop_id, min(provinsi) AS provinsi FROM shop_profiles GROUP BY shop_id
), placed AS (
    SELECT provinsi, yearmonth, shop_id, omset FROM clean_item_months JOIN homes USING (shop_id)
), padded AS (
    SELECT * FROM placed
    UNION ALL BY NAME
    SELECT provinsi, unnest($months) AS yearmonth FROM (SELECT DISTINCT provinsi FROM placed)
), monthly AS (
    SELECT provinsi, yearmonth, count(DISTINCT shop_id) AS shops, coalesce(sum(omset), 0) AS revenue
    FROM padded
    GROUP BY ALL
)
SELECT
    *,
    (revenue - lag(revenue) OVER province) / nullif(lag(revenue) OVER province, 0) AS growth,
    sum(revenue) OVER province AS revenue_to_date
FROM monthly
WINDOW province AS (PARTITION BY provinsi ORDER BY yearmonth)
