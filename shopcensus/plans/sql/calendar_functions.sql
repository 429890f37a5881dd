WITH days AS (
    SELECT scraper_timestamp::DATE AS scrape_date, count(*) AS scrapes, yearmonth
    FROM utc_scrapes
    GROUP BY ALL
)
SELECT
    *,
    day(last_day(scrape_date)) AS days_in_month,
    days_in_month AS days_in_cur_month,
    day(scrape_date - day(scrape_date)::INT) AS days_in_prev_month,
    day(scrape_date) - 1 AS days_elapsed,
    CASE WHEN yearmonth IN $months THEN strftime(scrape_date, '%b %Y') END AS year_month
FROM days
