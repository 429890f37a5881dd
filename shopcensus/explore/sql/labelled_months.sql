SELECT yearmonth, sum(scrapes)::BIGINT AS scrapes, year_month FROM calendar_functions GROUP BY ALL
