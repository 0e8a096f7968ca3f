"""Scores documents for quality with a factorisation machine over words, structure and metadata."""
