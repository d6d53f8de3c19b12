"""Queries on vacancy."""
