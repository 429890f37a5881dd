SELECT
    row_key.*, omset,
    sum(omset) OVER (PARTITION BY shop_id, item_id, yearmonth) AS month_total,
    sum(omset) OVER (PARTITION BY shop_id, item_id) AS total
FROM listing_series
