"""Queries that load deliveries."""
