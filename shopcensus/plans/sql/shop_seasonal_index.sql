SELECT
    shop_id, yearmonth, sum_omset_monthly,
    sum(sum_omset_monthly) OVER shop AS sum_sum_omset_monthly,
    sum_sum_omset_monthly / count(*) OVER shop AS average_in_ayear,
    count(*) OVER shop AS c_yearmonth,
    sum_omset_monthly / nullif(average_in_ayear, 0) AS seasonal_index
FROM shop_monthly_revenue
WINDOW shop AS (PARTITION BY shop_id)
