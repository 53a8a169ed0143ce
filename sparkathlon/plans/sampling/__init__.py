"""Reproducible splits, samples and training pairs."""
