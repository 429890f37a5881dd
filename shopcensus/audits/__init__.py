"""Audits of the input data, the sales estimates and the rows removed by each filter."""
