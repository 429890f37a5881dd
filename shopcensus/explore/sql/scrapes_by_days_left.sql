SELECT last_day(scrape_date) - scrape_date + 1 AS days_left, sum(scrapes)::BIGINT AS scrapes
FROM calendar_functions
GROUP BY ALL
