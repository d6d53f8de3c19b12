"""Queries on addresses and their history."""
