"""Batch jobs that write to the warehouse. A failed job leaves its table unchanged."""
