"""Parking reports: revenue, feeds and merchant data quality checks."""
