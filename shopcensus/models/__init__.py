"""Spark MLlib models that impute or forecast values missing from the scraped data."""
