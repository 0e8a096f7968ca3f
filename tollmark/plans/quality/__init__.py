"""Data quality audits for the source tables."""
