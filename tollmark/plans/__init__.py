"""Batch reports. Each takes ``(spark, source)`` plus keyword parameters and returns a DataFrame."""
