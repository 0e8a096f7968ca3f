"""Cluster near-duplicate documents using b-bit MinHash over word shingles."""
