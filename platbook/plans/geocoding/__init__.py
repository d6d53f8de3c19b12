"""Queries that geocode addresses."""
