"""Reusable DataFrame operators. They take column names as arguments and are independent of the feed schemas."""
