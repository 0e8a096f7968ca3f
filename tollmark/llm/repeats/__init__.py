"""Removes long duplicate substrings from a corpus, using suffix arrays built by prefix-free parsing."""
