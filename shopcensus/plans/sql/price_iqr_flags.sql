SELECT
    shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
    price, price_low, price_high, is_outlier_price
FROM outlier_flags
