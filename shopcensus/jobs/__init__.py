"""Batch jobs that write output tables: build, load, merge, refresh and export."""
