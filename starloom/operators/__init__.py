"""Reusable DataFrame operators: one row per key, lookups, loads, layouts and checks."""
