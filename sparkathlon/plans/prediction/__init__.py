"""Supervised learning jobs on tabular data: read contest files, fit a model and write a submission file."""
