"""Shared helpers for corpus operators: Arrow tasks, vectorised word operations and joins that minimise shuffling."""
