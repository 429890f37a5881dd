SELECT
    year(scrape_date)::INT AS year, month(scrape_date)::INT AS month, day(scrape_date)::INT AS day,
    scrapes
FROM calendar_functions
