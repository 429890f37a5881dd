SELECT days_elapsed, sum(scrapes)::BIGINT AS scrapes FROM calendar_functions GROUP BY ALL
