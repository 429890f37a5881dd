"""Structured Streaming jobs that incrementally update tables while the crawl runs.

Scrapes can arrive months late and must not be lost, so no job drops late data. Job state is stored
in Parquet tables, unless it is limited to a few values per listing or to a bounded time
range.
"""
