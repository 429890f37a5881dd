WITH wide AS (
    PIVOT (
        SELECT shop_id, 'omset_' || yearmonth AS label, sum_omset_monthly FROM shop_monthly_revenue
    )
    ON label IN (
        omset_202001, omset_202002, omset_202003, omset_202004, omset_202005, omset_202006,
        omset_202007, omset_202008, omset_202009, omset_202010, omset_202011, omset_202012
    )
    USING max(sum_omset_monthly)
), totals AS (
    SELECT
        shop_id,
        sum(sum_omset_monthly) AS omset_total,
        first(yearmonth ORDER BY sum_omset_monthly DESC, yearmonth) AS peak_month
    FROM shop_monthly_revenue
    WHERE sum_omset_monthly IS NOT NULL
    GROUP BY shop_id
)
SELECT * FROM wide LEFT JOIN totals USING (shop_id)
