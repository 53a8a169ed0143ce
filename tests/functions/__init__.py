"""Tests for sparkathlon.functions."""
