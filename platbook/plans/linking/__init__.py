"""Queries that link addresses to parcels."""
