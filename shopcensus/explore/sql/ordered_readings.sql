SELECT row_key.*, sold_adj FROM listing_series ORDER BY ALL NULLS FIRST
