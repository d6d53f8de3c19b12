"""Queries that train and apply a model."""
