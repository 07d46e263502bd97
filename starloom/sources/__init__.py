"""Readers for the raw inputs: Parquet tables, JSON-lines trees, CSV folders and staged slices."""
