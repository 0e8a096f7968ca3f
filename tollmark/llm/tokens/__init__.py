"""Tokenize a corpus into compact binary files of token ids, and read them back."""
