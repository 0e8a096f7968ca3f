"""Finds license texts, notices and mentions by matching templates with optional and replaceable regions."""
