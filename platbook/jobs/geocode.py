"""Jobs that maintain the geocode table and the geocode cache."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.jobs.report import Report, log, report
from platbook.operators.batch_calls import CallLimits, BatchClient, call_in_batches
from platbook.operators.incremental import (
    iter_key_range_batches,
    get_pending_rows,
    process_pending,
)
from platbook.operators.ranking import first_per_group
from platbook.operators.validation import SchemaValidation
from platbook.schemas import (
    GEOCODE_RESPONSE,
    GEOCODE_CACHE,
    GEOCODE_RESULTS,
    KEY,
    GEOCODE_REQUEST,
    REQUEST_FIELDS,
)
from platbook.sources.scratch import materialize, materialize_with_count
from platbook.sources.table import Table
from platbook.sources.warehouse import Warehouse
from platbook.transforms import geocoding
from platbook.transforms.geocoding import CACHE, RESOLVER, UNRESOLVED, Resolver
from platbook.transforms.sales import locate_sales, find_unlocated_sales

# Addresses per committed batch. Each batch is a distributed job, and a failure loses at most one batch.
BATCH_ROWS = 50_000_000

# Batch size for an external geocoding service, which takes about an hour to process this many addresses.
SERVICE_BATCH_ROWS = 500_000


def _validate_results(results: DataFrame) -> DataFrame:
    return geocoding.with_points(
        SchemaValidation(results, GEOCODE_RESULTS)
        .strict()
        .select(*GEOCODE_RESULTS.names)
    )


def append_geocodes(
    warehouse: Warehouse,
    addresses: DataFrame,
    resolver: Resolver,
    batch_rows: int = BATCH_ROWS,
) -> Report:
    """Geocode addresses missing from the geocode table, committing each batch. A restart skips committed rows."""
    table = warehouse.geocodes
    pending = get_pending_rows(
        geocoding.build_address_requests(addresses), table.read(), [KEY]
    )
    return _geocode(
        table, pending, warehouse.geocode_cache.read(), resolver, batch_rows
    )


def append_geocodes_micro_batch(
    warehouse: Warehouse, addresses: DataFrame, resolver: Resolver
) -> Report:
    """Micro-batch variant of `append_geocodes` that shuffles only the matching stored rows and cache entries."""
    table = warehouse.geocodes
    requests = materialize(geocoding.build_address_requests(addresses))
    pending = get_pending_rows(
        requests, table.read().join(requests, KEY, "left_semi"), [KEY]
    )
    cache = geocoding.get_matching_cache_entries(
        requests, warehouse.geocode_cache.read()
    )
    return _geocode(table, pending, cache, resolver, BATCH_ROWS)


def _geocode(
    table: Table,
    pending: DataFrame,
    cache: DataFrame,
    resolver: Resolver,
    batch_rows: int,
) -> Report:
    lookup_results, pending_count = materialize_with_count(
        geocoding.look_up_in_cache(pending, cache)
    )
    log.info("Addresses to geocode: %d", pending_count)
    inserted_count = 0
    for batch in iter_key_range_batches(
        lookup_results, pending_count, F.col(KEY), batch_rows
    ):
        inserted_count += table.append(
            _validate_results(geocoding.resolve_misses(batch, resolver))
        )["rows"]
    return report(
        "Geocodes inserted",
        inserted_count,
        still_pending=pending_count - inserted_count,
    )


def geocode_pending(
    warehouse: Warehouse,
    addresses: DataFrame,
    resolver: Resolver,
    batch_rows: int = BATCH_ROWS,
) -> Report:
    """Backfill missing points on existing rows, then geocode the pending addresses."""
    backfill_points(warehouse)
    return append_geocodes(warehouse, addresses, resolver, batch_rows)


def recover_unresolved(warehouse: Warehouse, addresses: DataFrame) -> Report:
    """Delete unresolved rows and reprocess all pending addresses using only the cache, in a single commit."""
    table = warehouse.geocodes
    existing = table.read()
    is_unresolved = F.col("geocode_method").eqNullSafe(UNRESOLVED)
    retained_geocodes = geocoding.with_points(existing.where(~is_unresolved))
    reprocessed = geocoding.geocode_from_cache(
        get_pending_rows(addresses, retained_geocodes, [KEY]),
        warehouse.geocode_cache.read(),
    )
    merged = retained_geocodes.unionByName(
        _validate_results(reprocessed).withColumn("is_new", F.lit(True)),
        allowMissingColumns=True,
    )
    deleted_count = existing.where(is_unresolved).count()
    return report(
        "Geocodes redone",
        table.replace(merged, inserted=F.col("is_new"))["inserted"],
        rows_deleted=deleted_count,
    )


def backfill_points(warehouse: Warehouse) -> Report:
    """Backfill missing points from their coordinates. Skip the write if there is nothing to backfill."""
    table = warehouse.geocodes
    existing = table.read()
    if missing_count := existing.where(geocoding.lacks_point()).count():
        table.replace(geocoding.with_points(existing))
    return report("Points filled", missing_count)


def geocode_sales(
    warehouse: Warehouse,
    parcels: DataFrame,
    street_ranges: DataFrame,
    batch_rows: int = BATCH_ROWS,
) -> Report:
    """Geocode sales that have no location, skipping those attempted in previous runs."""
    sales = find_unlocated_sales(warehouse.property_sales.read())
    geocode_batch = partial(
        locate_sales, parcels=parcels, streets=geocoding.index_streets(street_ranges)
    )
    return report(
        "Sales geocoded",
        process_pending(
            sales, warehouse.sale_geocodes, ["sale_id"], geocode_batch, batch_rows
        ),
    )


def _build_cache_entries(responses: DataFrame, cache: DataFrame) -> DataFrame:
    """Build cache entries from successful responses, assigning ids above the cache's current maximum."""
    first_id = (cache.agg(F.max("entry_id")).first()[0] or 0) + 1
    metadata_columns = {
        "entry_id": F.monotonically_increasing_id() + first_id,
        "cached_at": F.localtimestamp(),
        "origin": F.lit(RESOLVER),
    }
    return (
        responses.where(geocoding.is_located())
        .withColumns(metadata_columns)
        .select(*GEOCODE_CACHE.names)
    )


def compact_cache(
    warehouse: Warehouse, addresses: DataFrame, resolver: Resolver
) -> Report:
    """Deduplicate the cache to one successful entry per address, and add resolver results for cache misses."""
    table = warehouse.geocode_cache
    cache = table.read()
    misses = materialize(
        geocoding.find_cache_misses(
            geocoding.build_address_requests(addresses), cache
        ).select(*REQUEST_FIELDS)
    )
    latest_entries = geocoding.get_latest_cache_entries(cache).withColumn(
        "origin", F.lit(CACHE)
    )
    entries = latest_entries.unionByName(_build_cache_entries(resolver(misses), cache))
    counts = table.replace(entries, added=F.col("origin") == RESOLVER)
    return report("Cache entries added", counts["added"], entries=counts["rows"])


def call_geocoder(
    warehouse: Warehouse,
    addresses: DataFrame,
    client_factory: Callable[[], BatchClient],
    limits: CallLimits = CallLimits(),
    batch_rows: int = SERVICE_BATCH_ROWS,
) -> DataFrame:
    """Send the distinct cache misses to a batch geocoder, and return each with its `addresses` and response.

    Responses are committed to `service_calls` every `batch_rows` requests, so an outage loses at most one batch.
    Later runs retry failed requests and skip completed ones.
    """
    table = warehouse.service_calls
    misses = materialize(
        geocoding.find_cache_misses(
            geocoding.build_address_requests(addresses), warehouse.geocode_cache.read()
        )
    )
    pending, pending_count = materialize_with_count(
        get_pending_rows(misses, table.read().where(F.isnull("error")), REQUEST_FIELDS)
    )
    for batch in iter_key_range_batches(
        pending, pending_count, F.hash(*REQUEST_FIELDS), batch_rows
    ):
        counts = table.append(
            call_in_batches(
                batch, GEOCODE_REQUEST, GEOCODE_RESPONSE, client_factory, limits
            ),
            failed=F.isnotnull("error"),
        )
        report("Requests sent", counts["rows"], failed=counts["failed"])
    responses = first_per_group(
        table.read(), REQUEST_FIELDS, [F.asc_nulls_first("error")]
    )
    return misses.join(responses, list(REQUEST_FIELDS))


def service_resolver(
    warehouse: Warehouse,
    client_factory: Callable[[], BatchClient],
    limits: CallLimits = CallLimits(),
) -> Resolver:
    """Build a resolver that calls an external geocoder and caches successful results before returning."""

    def resolve(requests: DataFrame) -> DataFrame:
        responses = materialize(
            call_in_batches(
                requests, GEOCODE_REQUEST, GEOCODE_RESPONSE, client_factory, limits
            )
        )
        cache = warehouse.geocode_cache
        report(
            "Cache entries added",
            cache.append(_build_cache_entries(responses, cache.read()))["rows"],
        )
        return responses

    return resolve
