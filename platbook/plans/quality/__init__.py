"""Queries that audit the stored data and estimate its size."""
