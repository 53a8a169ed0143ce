"""Queries that clean, impute, scale and encode columns."""
