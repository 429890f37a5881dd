SELECT * FROM outlier_flags WHERE is_outlier_price OR is_outlier_m_sold
