"""Readers and writers. Readers take an explicit schema, and writers never overwrite existing files."""
