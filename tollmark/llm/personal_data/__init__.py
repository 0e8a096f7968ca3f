"""Detect and mask personal data (PII) with a semi-Markov conditional random field and four fixed-format rules."""
