"""Build, update and query the address table and the address state history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs import history
from platbook.plans.common import delivered_rows
from platbook.sources.folder import DataFolder
from platbook.sources.inbox import TableInbox
from platbook.sources.warehouse import Warehouse
from platbook.transforms import addresses

REPORT_DAYS = (date(2021, 5, 15), date(2024, 12, 31))


def unique_addresses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the address table: one row per key, with its first and last seen dates."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history.rebuild_addresses(warehouse)
    return warehouse.addresses.read()


def unique_addresses_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the deliveries into the address table and return it with each key's change type."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    if warehouse.addresses.is_empty():
        history.rebuild_addresses(warehouse)
    before = warehouse.addresses.read()
    history.upsert_addresses(warehouse, delivered_rows(warehouse.inputs))
    return addresses.with_change_type(warehouse.addresses.read(), before)


def state_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the state history (SCD Type 2): one row per interval of unchanged address state."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history.rebuild_states(warehouse)
    return warehouse.address_states.read()


def state_history_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the deliveries into the state history, extending, splitting or combining intervals, and return it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    history.merge_states(warehouse, TableInbox(warehouse.inputs))
    return warehouse.address_states.read()


def state_as_of(
    spark: SparkSession, data_dir: str, as_of_dates: Sequence[date] = REPORT_DAYS
) -> DataFrame:
    """Return the state of every address as of each given date."""
    return addresses.state_as_of(
        DataFolder(spark, data_dir).read("address_snapshots"), as_of_dates
    )


def state_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a state column, with its old and new values."""
    return addresses.state_change_log(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def presence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps where an address was missing from loaded quarters and later reappeared."""
    return addresses.presence_gaps(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def address_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys and fields whose values in the address table may be stale."""
    return addresses.find_address_drift(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def address_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keys that refer to the same delivery point across key changes and renames."""
    return addresses.build_identity_clusters(
        DataFolder(spark, data_dir).read("address_snapshots")
    )
