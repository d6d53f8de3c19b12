"""Queries on sales and ownership."""
