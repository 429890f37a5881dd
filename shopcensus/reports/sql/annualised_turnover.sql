WITH spans AS (
    SELECT
        shop_id,
        1 + date_diff('month', strptime(min(yearmonth), '%Y%m'), strptime(max(yearmonth), '%Y%m'))
            AS trading_months
    FROM clean_item_months
    GROUP BY shop_id
)
SELECT
    shop_id, trading_months, annual_turnover, umkm,
    annual_turnover * len($months) / trading_months AS annualised_turnover,
    (SELECT arg_min(tier, bound) FROM size_tiers
        WHERE annual_turnover * len($months) / trading_months <= bound) AS annualised_umkm
FROM shop_turnover
JOIN spans USING (shop_id)
