SELECT
    scrape_date + 1 - isodow(scrape_date)::INT AS monday,
    scrape_date + 7 - isodow(scrape_date)::INT AS sunday,
    sum(scrapes)::BIGINT AS scrapes
FROM calendar_functions
GROUP BY ALL
