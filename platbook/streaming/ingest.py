"""Streaming ingestion of address lines and sale records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platbook.jobs.ingest import stage_snapshots
from platbook.operators.ranking import first_per_group
from platbook.schemas import SALE_FIELDS, SNAPSHOT_FIELDS
from platbook.sources.delimited import split_records
from platbook.sources.fixed_width import parse_fixed_width
from platbook.sources.manifest import Delivery
from platbook.sources.table import MicroBatch
from platbook.sources.warehouse import Warehouse
from platbook.streaming.sinks import MergeOnReadTable, for_each_batch
from platbook.transforms.deliveries import validate_sales
from platbook.transforms.sales import current_sales


def ingest_snapshot_lines(
    lines: DataFrame,
    deliveries: Sequence[Delivery],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append valid lines to live_snapshots and the violations of invalid lines to live_quarantine."""
    snapshots = warehouse.live_snapshots
    quarantine = warehouse.live_quarantine

    def load_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        staged, violations = stage_snapshots(
            snapshots, parse_fixed_width(batch_df, deliveries, SNAPSHOT_FIELDS.names)
        )
        quarantine.append(violations, batch)
        snapshots.append(staged, batch)

    return for_each_batch(
        lines, warehouse.checkpoint("snapshot_lines"), load_batch, trigger_interval
    )


def _get_latest_versions(sales: DataFrame) -> DataFrame:
    """Return each sale's latest version by period, then record_id. Rows that predate the stream have no record_id."""
    newest_first = [
        F.desc("end_date"),
        F.desc("start_date"),
        F.desc_nulls_last("record_id"),
    ]
    return first_per_group(sales, ["sale_id"], newest_first)


def live_sales(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse.live_sales, _get_latest_versions)


def upsert_sale_records(
    records: DataFrame,
    deliveries: Sequence[Delivery],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain one current row per sale in `live_sales`, seeded with the current versions of the stored sales."""
    sales = live_sales(warehouse)
    if sales.table.is_empty():
        sales.table.replace(
            current_sales(warehouse.property_sales.read()).withColumn(
                "record_id", F.lit(None)
            )
        )
    valid_deliveries = [delivery for delivery in deliveries if not delivery.faults()]

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        typed = validate_sales(
            split_records(batch_df, valid_deliveries, SALE_FIELDS.names)
        ).lenient()
        sales.merge(_get_latest_versions(typed.where(F.isnotnull("sale_id"))), batch)

    return for_each_batch(
        records, warehouse.checkpoint("sale_records"), upsert_batch, trigger_interval
    )
