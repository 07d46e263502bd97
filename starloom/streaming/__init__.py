"""Incremental refresh of the tables as new log files arrive, with Structured Streaming."""
