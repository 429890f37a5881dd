"""The census pipeline, composed from the operators, and a query for each of its steps."""
