"""Tests for sparkathlon.operators."""
