-- Every item-month with its two flags and its fences.
SELECT
    s.*,
    (price NOT BETWEEN price_low - 1e-9 AND price_high + 1e-9) IS TRUE AS is_outlier_price,
    (ch_m_sold_adj NOT BETWEEN growth_low - 1e-9 AND growth_high + 1e-9) IS TRUE
        AS is_outlier_m_sold,
    price_low, price_high, growth_low, growth_high
FROM sales_growth AS s
JOIN category_month_fences AS f
    ON (s.parent_name, s.sub_name, s.sub_sub_name, s.yearmonth)
        IS NOT DISTINCT FROM (f.parent_name, f.sub_name, f.sub_sub_name, f.yearmonth)
