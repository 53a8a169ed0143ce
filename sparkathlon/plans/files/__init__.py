"""File ingestion and export queries."""
