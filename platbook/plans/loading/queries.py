"""Queries that ingest pending deliveries or validate them before ingestion."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs import ingest
from platbook.jobs.quarterly import update_archive
from platbook.jobs.tasks import TASKS, Run, Task, run_tasks, select_tasks
from platbook.plans.common import CITY, delivered_rows
from platbook.schemas import GEOCODE_RESULTS, KEY
from platbook.sources.external import TableStore, scratch_schema
from platbook.sources.folder import DataFolder
from platbook.sources.inbox import TableInbox
from platbook.sources.manifest import SALE_FEED
from platbook.sources.scratch import materialize
from platbook.sources.warehouse import Warehouse
from platbook.transforms import deliveries


def sales_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append deliveries for periods not yet loaded, and return the sales table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ingest.load_sales(warehouse, TableInbox(warehouse.inputs))
    return warehouse.property_sales.read()


def sales_period_reload(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite redelivered periods, and return the sales table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ingest.reload_sales(warehouse, TableInbox(warehouse.inputs))
    return warehouse.property_sales.read()


def sales_load_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sale delivery would be loaded, skipped or rejected."""
    data = DataFolder(spark, data_dir)
    sale_deliveries = TableInbox(data).deliveries(SALE_FEED)
    return deliveries.sales_load_plan(
        sale_deliveries, data.read("sale_csv_records"), data.read("property_sales")
    )


def sales_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped columns, missing columns and headers that would be dropped for each sale delivery."""
    data = DataFolder(spark, data_dir)
    sale_deliveries = TableInbox(data).deliveries(SALE_FEED)
    return deliveries.sales_mapping_check(
        sale_deliveries,
        data.read("sale_csv_records"),
        data.read("property_sales").columns,
    )


def sale_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in readable sale files that ingestion would null out, for reporting to the provider."""
    inbox = TableInbox(DataFolder(spark, data_dir))
    readable_deliveries = [
        delivery for delivery in inbox.deliveries(SALE_FEED) if not delivery.faults()
    ]
    return deliveries.get_sale_violations(
        deliveries.validate_sales(inbox.sale_text(readable_deliveries))
    )


def snapshot_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the snapshot table from the address deliveries, excluding quarantined lines."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ingest.load_snapshots(warehouse, TableInbox(warehouse.inputs))
    return warehouse.address_snapshots.read()


def snapshot_merge_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add new and late-arriving quarters, overwrite reissued ones, and return the snapshot table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    ingest.merge_snapshots(warehouse, TableInbox(warehouse.inputs))
    return warehouse.address_snapshots.read()


def snapshot_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values in the address files that cause a line to be quarantined."""
    validated_df = deliveries.validate_snapshots(
        TableInbox(DataFolder(spark, data_dir)).address_text()
    )
    violations_df = deliveries.get_snapshot_violations(validated_df)
    return violations_df.select(
        "line_id", "field_name", "file_path", "raw_value", "expected_type"
    )


def pending_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivered row for each key and quarter not yet in the snapshot table."""
    data = DataFolder(spark, data_dir)
    return deliveries.pending_snapshot_rows(
        delivered_rows(data), data.read("address_snapshots")
    )


def run_all_tasks(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Run all eight tasks, from raw deliveries to links and point geometries, and return their results."""
    warehouse = Warehouse(
        spark, data_dir, warehouse_dir, start_empty=["address_snapshots"]
    )
    return (
        run_tasks(Run(warehouse, TableInbox(warehouse.inputs), city))
        .to_frame(spark)
        .drop("table_rows")
    )


def run_phase_strict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the loading phase so that any invalid address line fails its task, and return results and row counts."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    context = Run(warehouse, TableInbox(warehouse.inputs), CITY, strict=True)
    return (
        run_tasks(context, select_tasks(phase=1), count_tables=True)
        .to_frame(spark)
        .drop("phase")
    )


def run_tasks_on_database(
    spark: SparkSession,
    data_dir: str,
    source: TableStore | None = None,
    target: TableStore | None = None,
    parcel_table: str = "parcels",
    tasks: Sequence[Task] = TASKS,
    city: str = CITY,
) -> DataFrame:
    """Run the tasks with the parcel roll in `source` and the archive tables in `target`, and return their results.

    Each store is a `Database` or a `CatalogSchema`, and defaults to a temporary schema seeded from the inputs.
    """
    data = DataFolder(spark, data_dir)
    with ExitStack() as stack:
        if source is None:
            source = stack.enter_context(scratch_schema(spark))
            parcels_df = data.read("parcels").select(
                "parcel_id", "street_number", "street_prefix", "street_name"
            )
            source.replace(parcel_table, parcels_df)
        warehouse = Warehouse(
            spark, data_dir, target=target or stack.enter_context(scratch_schema(spark))
        )
        if target is None:
            for name in ("property_sales", "geocodes"):
                warehouse.table(name).append(data.read(name))
        context = Run(
            warehouse, TableInbox(data), city, source=source, parcel_table=parcel_table
        )
        return run_tasks(context, tasks, count_tables=True).to_frame(spark)


def quarterly_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Update the whole archive from the pending deliveries, and return the published address master table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    update_archive(Run(warehouse, TableInbox(warehouse.inputs), city))
    return warehouse.address_master.read()
