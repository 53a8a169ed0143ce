"""Data profiling queries for exploring a table before modelling."""
