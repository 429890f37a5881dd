SELECT
    date_diff('month', scrape_date - $short_counter_days, scrape_date)::INT AS earlier_months,
    sum(scrapes)::BIGINT AS scrapes
FROM calendar_functions
GROUP BY ALL
