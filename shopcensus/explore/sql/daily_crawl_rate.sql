SELECT
    yearmonth,
    sum(days.scrapes)::BIGINT AS scrapes,
    days_in_month,
    sum(days.scrapes) / days_in_month AS scrapes_per_day
FROM calendar_functions AS days
GROUP BY yearmonth, days_in_month
