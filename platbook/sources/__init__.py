"""Storage I/O for deliveries, Parquet tables, databases and scratch space."""
