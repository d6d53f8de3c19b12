"""Data quality audits and cardinality estimates for the stored data."""

from pyspark.sql import DataFrame, SparkSession

from platbook.sources.folder import DataFolder
from platbook.transforms import audits, estimates


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, pending and reissued quarters, and each quarter's null-key, conflicting and late rows."""
    data = DataFolder(spark, data_dir)
    return audits.delivery_calendar(
        data.read("address_snapshots"), data.read("deliveries")
    )


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every snapshot column by quarter."""
    return audits.profile_columns(DataFolder(spark, data_dir).read("address_snapshots"))


def geocode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored geocodes that fail quality checks, with the reasons."""
    data = DataFolder(spark, data_dir)
    return audits.geocode_audit(data.read("geocodes"), data.read("address_snapshots"))


def key_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct key counts, per quarter and overall, for job sizing."""
    return estimates.key_count_estimate(
        DataFolder(spark, data_dir).read("address_snapshots")
    )
