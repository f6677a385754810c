"""Spark data source for WARC web archives (ISO 28500), and page archiving built on it."""
