"""Clustering and other unsupervised learning jobs."""
