"""Queries that read their input as a stream."""
