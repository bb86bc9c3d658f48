"""Upcoming auction catalog: lot listings, JSON documents and reports."""
