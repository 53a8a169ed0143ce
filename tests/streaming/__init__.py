"""Tests for sparkathlon.streaming."""
