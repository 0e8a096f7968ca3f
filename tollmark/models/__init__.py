"""Prediction and scoring models.

Each model is trained on data before a cutoff and evaluated on data after it, against a simple baseline.
It writes the ``predictions`` and ``evaluation`` tables to its ``folder``.
"""
