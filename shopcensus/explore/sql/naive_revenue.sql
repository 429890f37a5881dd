SELECT
    row_key.*,
    sold30_adj / $short_counter_days * day(last_day(scraper_timestamp)) * price AS naive_revenue,
    omset - naive_revenue AS excess
FROM listing_series
