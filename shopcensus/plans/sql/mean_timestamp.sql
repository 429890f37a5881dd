SELECT shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name, scraper_timestamp
FROM monthly_rollup
