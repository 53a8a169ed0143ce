"""Jobs and queries that generate, parse and score small serialized records."""
