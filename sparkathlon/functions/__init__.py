"""Column expression helpers. Each function takes columns and returns a column without triggering a Spark job."""
