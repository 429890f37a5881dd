SELECT * EXCLUDE (yearmonth, counter) FROM utc_scrapes
