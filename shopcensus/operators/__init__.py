"""DataFrame-to-DataFrame operators: census pipeline stages and their shared utilities."""
