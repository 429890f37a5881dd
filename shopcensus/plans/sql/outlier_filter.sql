SELECT * EXCLUDE (price_low, price_high, growth_low, growth_high)
FROM outlier_flags
WHERE NOT (is_outlier_price OR is_outlier_m_sold)
