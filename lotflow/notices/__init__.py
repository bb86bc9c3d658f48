"""Auction notice discovery, lot extraction and load auditing."""
