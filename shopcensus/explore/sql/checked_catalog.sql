SELECT * EXCLUDE (yearmonth) FROM utc_catalog
