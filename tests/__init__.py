"""Tests for the sparkathlon library."""
