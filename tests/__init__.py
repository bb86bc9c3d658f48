"""Tests for lotflow."""
