"""Jobs and queries on free text."""
