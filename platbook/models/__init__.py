"""Models trained on the records, either with Spark ML or from aggregates computed in Spark."""
