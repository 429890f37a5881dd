SELECT parent_name, sub_name, sub_sub_name, var_pop(ln(price)) AS log_price_variance
FROM listing_snapshots
WHERE price > 0
GROUP BY ALL
