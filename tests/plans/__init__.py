"""Tests for sparkathlon.plans."""
