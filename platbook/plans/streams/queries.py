"""Streaming queries. Each processes all available data from an input table and returns its target table.

Subsequent calls with the same `warehouse_dir` process only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from platbook.operators.incremental import get_pending_rows
from platbook.plans.common import address_table, build_offline_resolver
from platbook.schemas import GEOCODE_RESULTS, KEY, SALES, STATES
from platbook.sources.folder import read_stream
from platbook.sources.inbox import TableInbox
from platbook.sources.manifest import ADDRESS_FEED, SALE_FEED
from platbook.sources.warehouse import Warehouse
from platbook.streaming import addresses, ingest
from platbook.transforms.geocoding import filter_street_addresses


def stream_snapshot_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest valid address lines exactly once, and return them as typed rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    deliveries = TableInbox(warehouse.inputs).deliveries(ADDRESS_FEED)
    ingest.ingest_snapshot_lines(
        warehouse.inputs.stream("snapshot_lines"), deliveries, warehouse
    ).awaitTermination()
    return warehouse.live_snapshots.read()


def stream_sales_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert streamed sale records and corrections, and return the current row for each sale."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    deliveries = TableInbox(warehouse.inputs).deliveries(SALE_FEED)
    ingest.upsert_sale_records(
        warehouse.inputs.stream("sale_csv_records"), deliveries, warehouse
    ).awaitTermination()
    return ingest.live_sales(warehouse).read().select(*SALES.names)


def stream_geocode(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Geocode pending addresses as a stream, and return only the newly added geocodes."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    existing_df = warehouse.geocodes.read()
    feed_path = f"{warehouse.root}/addresses_to_geocode"
    get_pending_rows(
        filter_street_addresses(address_table(warehouse.inputs)), existing_df, [KEY]
    ).write.mode("append").parquet(feed_path)
    resolver = build_offline_resolver(warehouse.inputs)
    addresses.geocode_address_stream(
        read_stream(spark, feed_path), warehouse, resolver
    ).awaitTermination()
    return (
        warehouse.geocodes.read()
        .join(existing_df, KEY, "left_anti")
        .select(*GEOCODE_RESULTS.names)
    )


def stream_unique_addresses(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the address table, with each address's latest vacancy status."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    addresses.track_addresses(
        warehouse.inputs.stream("address_snapshots"), warehouse
    ).awaitTermination()
    return addresses.live_addresses(warehouse).read()


def stream_state_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update and return the state history, handling out-of-order rows."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    addresses.track_states(
        warehouse.inputs.stream("address_snapshots"), warehouse
    ).awaitTermination()
    return addresses.live_states(warehouse).read().select(*STATES.names)


def stream_vacancy_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count distinct addresses and vacant addresses by quarter and zip code."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    addresses.count_vacancies(
        warehouse.inputs.stream("address_snapshots"), warehouse
    ).awaitTermination()
    return addresses.live_vacancy_counts(warehouse).read()
