"""Tests for sparkathlon.learning."""
