-- The result of the exit model, less the risk.
SELECT
    shop_id,
    CASE WHEN shop_id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    max(yearmonth) < '202101' AS exited
FROM utc_scrapes
WHERE shop_id IS NOT NULL
GROUP BY shop_id
HAVING bool_or(yearmonth = '202009')
