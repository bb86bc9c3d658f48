"""Batch jobs, with their inputs, write order and restart guarantees."""
