"""Queries that evaluate predictions against ground truth."""
