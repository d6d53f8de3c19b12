"""Predefined queries over a directory of input tables, grouped by subject.

Each takes (spark, data_dir) and returns a DataFrame. Queries that write tables also take `warehouse_dir`,
which defaults to a new scratch warehouse. The accompanying SQL files are independent reference implementations.
"""
