"""Queries on ordered data: ranks, running totals, consecutive runs and offsets."""
