SELECT row_key.*, sold_adj FROM listing_series WHERE yearmonth IN $months
