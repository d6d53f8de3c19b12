"""Geocode addresses and track the geocoding backlog."""

from collections.abc import Callable
from contextlib import suppress
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.address import is_street_address
from platbook.functions.geo import make_point, point_text
from platbook.jobs import geocode
from platbook.jobs.report import report
from platbook.operators import incremental
from platbook.operators.batch_calls import BatchClient, ServiceUnavailable
from platbook.plans.common import address_table, build_offline_resolver
from platbook.schemas import KEY, REQUEST_FIELDS
from platbook.sources.folder import DataFolder
from platbook.sources.geocoders import DryRunGeocoder
from platbook.sources.scratch import materialize_with_count
from platbook.sources.warehouse import Warehouse
from platbook.transforms import geocoding


def geocode_cache_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every street address using only the cache."""
    data = DataFolder(spark, data_dir)
    return geocoding.geocode_from_cache(address_table(data), data.read("geocode_cache"))


def geocode_by_street_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode every street address by interpolating along its street range."""
    data = DataFolder(spark, data_dir)
    return geocoding.geocode_by_street_range(
        address_table(data), data.read("street_ranges")
    )


def geocode_incremental(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Geocode pending addresses from the cache, falling back to street ranges, and return the geocode table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geocode.geocode_pending(
        warehouse,
        address_table(warehouse.inputs),
        build_offline_resolver(warehouse.inputs),
    )
    return geocoding.flatten_points(warehouse.geocodes.read())


def geocode_recovery(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reprocess unresolved and pending addresses using only the cache, and return the geocode table."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geocode.recover_unresolved(warehouse, address_table(warehouse.inputs))
    return geocoding.flatten_points(warehouse.geocodes.read())


def point_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill missing points and return the geocode table, with backfilled rows flagged as `filled`."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    before = warehouse.geocodes.read().withColumn(
        "lacked_point", geocoding.lacks_point()
    )
    geocode.backfill_points(warehouse)
    after = geocoding.flatten_points(geocoding.with_points(before))
    return after.withColumn("filled", F.col("lacked_point")).drop("lacked_point")


def geocode_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: start with no geocodes, fail the resolver after the first batch, then resume."""
    warehouse = Warehouse(spark, data_dir, start_empty=["geocodes"])
    addresses, total = materialize_with_count(
        geocoding.filter_street_addresses(address_table(warehouse.inputs))
    )
    resolver = build_offline_resolver(warehouse.inputs)
    call_counter = count()

    def failing_resolver(requests: DataFrame) -> DataFrame:
        if next(call_counter):
            raise ServiceUnavailable("The drill has cut off the resolver.")
        return resolver(requests)

    with suppress(ServiceUnavailable):
        geocode.geocode_pending(
            warehouse, addresses, failing_resolver, batch_rows=max(1, (total + 1) // 2)
        )
    report("Geocodes inserted before the stop", warehouse.geocodes.read().count())
    geocode.geocode_pending(warehouse, addresses, resolver)
    return geocoding.flatten_points(warehouse.geocodes.read())


def geocode_cache_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the cache to one entry per address, add geocodes resolved from street ranges, and return it."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geocode.compact_cache(
        warehouse,
        address_table(warehouse.inputs),
        build_offline_resolver(warehouse.inputs),
    )
    return warehouse.geocode_cache.read().drop("entry_id", "cached_at")


def geocode_service_calls(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    client_factory: Callable[[], BatchClient] | None = None,
) -> DataFrame:
    """Send each distinct cache miss to the batch geocoder created by `client_factory` and return the results.

    Without a factory this is a dry run that uses a stub geocoder and writes only to a scratch warehouse.
    """
    warehouse = Warehouse(spark, data_dir, warehouse_dir if client_factory else None)
    results = geocode.call_geocoder(
        warehouse, address_table(warehouse.inputs), client_factory or DryRunGeocoder
    )
    status = F.when(F.isnull("error"), "ok").otherwise("failed").alias("status")
    return results.select(
        *REQUEST_FIELDS, "addresses", status, "latitude", "longitude", "error"
    )


def sale_geocodes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Geocode sales with missing coordinates and return them with a GIS-compatible `point_text` column."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    geocode.geocode_sales(
        warehouse,
        warehouse.inputs.read("parcels"),
        warehouse.inputs.read("street_ranges"),
    )
    point = make_point(F.col("longitude"), F.col("latitude"))
    return warehouse.sale_geocodes.read().withColumn("point_text", point_text(point))


def geocode_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of addresses not yet geocoded, along with an estimate based on table sizes."""
    warehouse = Warehouse(spark, data_dir)
    addresses = address_table(warehouse.inputs)
    return incremental.backlog(
        addresses, warehouse.geocodes.read(), [KEY], pending_street=is_street_address()
    )


def pending_batch(
    spark: SparkSession, data_dir: str, max_calls: int = 5_000
) -> DataFrame:
    """Return the next batch of addresses to geocode, for a run limited to `max_calls` calls."""
    warehouse = Warehouse(spark, data_dir)
    addresses = geocoding.filter_street_addresses(address_table(warehouse.inputs))
    return incremental.get_next_batch(
        incremental.get_pending_rows(addresses, warehouse.geocodes.read(), [KEY]),
        [KEY],
        max_calls,
    )


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize geocoding coverage and confidence by zip code."""
    data = DataFolder(spark, data_dir)
    return geocoding.geocode_coverage(address_table(data), data.read("geocodes"))
