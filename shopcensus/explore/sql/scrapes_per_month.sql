SELECT yearmonth, count(*) AS scrapes FROM utc_scrapes GROUP BY ALL
