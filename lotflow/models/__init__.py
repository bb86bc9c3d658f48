"""Fitted models of prices, vehicles and auction volume."""
