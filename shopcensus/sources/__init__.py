"""Reading the scraped tables and storing results."""
