SELECT * EXCLUDE (is_price_anom), strftime(strptime(yearmonth, '%Y%m'), '%b %Y') AS year_month
FROM price_anomaly_flags
WHERE NOT is_price_anom
