"""Tests for sparkathlon.sources."""
