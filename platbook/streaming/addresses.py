"""Streaming updates for addresses, their state history, geocodes and vacancy counts.

Quarters can arrive years late, so these streams use no watermark and never drop late data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platbook.jobs.geocode import append_geocodes_micro_batch
from platbook.operators.history import update_runs
from platbook.operators.skew import null_safe_skew_join
from platbook.schemas import ADDRESSES, KEY, STATES
from platbook.settings import ROWS_PER_SORT_TASK
from platbook.sources.table import MicroBatch
from platbook.sources.warehouse import Warehouse
from platbook.streaming.sinks import MergeOnReadTable, for_each_batch
from platbook.transforms import addresses
from platbook.transforms.geocoding import Resolver
from platbook.transforms.vacancy import vacancy_sum_exprs

# Part of the storage layout of the streaming history tables. Do not change it while those tables exist.
NUM_KEY_BUCKETS = 32

# Approximate size of a snapshot row in a compressed shuffle. A row is about 20 times larger during a sort.
SHUFFLED_ROW_BYTES = 32

ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def live_addresses(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse.live_addresses, addresses.combine_addresses)


def track_addresses(
    snapshots: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per address, with its latest vacancy status, in `live_addresses`."""
    table = live_addresses(warehouse)

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.merge(addresses.addresses_with_vacancy(batch_df), batch)

    projected = snapshots.select(*ADDRESSES.names, "address_vacancy_indicator")
    return for_each_batch(
        projected, warehouse.checkpoint("addresses"), upsert_batch, trigger_interval
    )


def _get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each key's runs from its latest batch. A batch rewrites all runs of the keys it contains."""
    latest_batches = runs.groupBy(KEY).agg(F.max("batch_id").alias("batch_id"))
    return null_safe_skew_join(runs, latest_batches, [KEY, "batch_id"], "left_semi")


def live_states(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse.live_states, _get_latest_runs)


def track_states(
    snapshots: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the state history in `live_states`, rewriting only the keys present in each batch.

    A late row can split a run, and rebuilding the run requires its source rows, so these are stored in
    live_observations. Both tables are partitioned by key bucket, and a batch reads only the affected buckets.
    Files are sorted by date, which allows further pruning on the dates of the reopened runs.

    The first batch is the historical backfill and is sorted by key instead. An address rarely changes between
    quarters, so its adjacent rows compress well in the shuffle that builds the history.
    """
    states = live_states(warehouse)
    observations = warehouse.live_observations

    def bucket_and_sort(
        df: DataFrame, *sort_columns: str, slices: int = 1
    ) -> DataFrame:
        rebalanced = df.withColumn(
            "_slice", F.pmod(F.xxhash64(KEY), NUM_KEY_BUCKETS * slices)
        ).hint("rebalance", "_slice")
        bucketed = rebalanced.withColumn(
            "key_bucket", F.col("_slice") % NUM_KEY_BUCKETS
        ).drop("_slice")
        return bucketed.sortWithinPartitions("key_bucket", *sort_columns, "start_date")

    def bucket_and_sort_by_key(df: DataFrame) -> DataFrame:
        # Spark splits a large bucket by input file, separating a key's quarters. Slicing by key keeps them together.
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        return bucket_and_sort(
            df, KEY, slices=max(1, num_partitions // NUM_KEY_BUCKETS)
        )

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Micro-batches run in their own session, so this does not affect the caller's configuration.
        batch_df.sparkSession.conf.set(
            ADVISORY_PARTITION_SIZE_KEY,
            ROWS_PER_SORT_TASK.of(warehouse.spark) * SHUFFLED_ROW_BYTES,
        )
        prior_rows = observations.read()
        is_first_batch = states.table.is_empty()
        if not observations.append(
            (
                bucket_and_sort_by_key(batch_df)
                if is_first_batch
                else bucket_and_sort(batch_df)
            ),
            batch,
        )["rows"]:
            return
        # Read back the stored copy, which supports column pruning, unlike the micro-batch.
        new_rows = observations.read_newest_write()
        if is_first_batch:
            runs = addresses.state_history(new_rows)
        else:
            in_affected_bucket = F.col("key_bucket").isin(
                new_rows.agg(F.collect_set("key_bucket")).first()[0]
            )
            affected_keys = new_rows.select(KEY).distinct()
            stored_runs = null_safe_skew_join(
                states.table.read().where(in_affected_bucket),
                affected_keys,
                [KEY],
                "left_semi",
            )
            runs = update_runs(
                _get_latest_runs(stored_runs),
                new_rows,
                prior_rows.where(in_affected_bucket),
                addresses.STATE_TRACKING,
            )
        states.merge(
            bucket_and_sort(runs).withColumn("batch_id", F.lit(batch.number)), batch
        )

    return for_each_batch(
        snapshots.select(*STATES.names),
        warehouse.checkpoint("states"),
        upsert_batch,
        trigger_interval,
    )


def _sum_vacancy_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("start_date", "zip_code").agg(*vacancy_sum_exprs())


def live_vacancy_counts(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(warehouse.live_vacancy_counts, _sum_vacancy_counts)


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once.

    dropDuplicates would send every duplicate of a hot key to one task, whereas partial aggregation merges them
    before the shuffle. In a stream, current_timestamp is the batch timestamp, even on replay, so a row is new
    if its first and last timestamps are equal.
    """
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    seen = timestamped.groupBy(*stream.columns).agg(
        F.min("batch_time").alias("first"), F.max("batch_time").alias("last")
    )
    return seen.where(F.col("first") == F.col("last")).select(*stream.columns)


def count_vacancies(
    snapshots: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain distinct counts of all and vacant addresses per quarter and zip code in `live_vacancy_counts`.

    Each row yields an event for the address count and, if vacant, one for the vacant count. Events are
    deduplicated in Spark's state store, so only new ones increment the counts. The state grows with the number
    of distinct events, so RocksDB is used unless the session configures a state store provider.
    """
    counters = F.when(addresses.is_vacant(), F.lit(["addresses", "vacant"])).otherwise(
        F.lit(["addresses"])
    )
    events = addresses.drop_null_keys(snapshots).select(
        "start_date", "zip_code", KEY, F.explode(counters).alias("counter")
    )
    increments = _deduplicate_stream(events).withColumns(
        {
            name: (F.col("counter") == name).cast("long")
            for name in ("addresses", "vacant")
        }
    )
    table = live_vacancy_counts(warehouse)

    def merge_counts(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.merge(_sum_vacancy_counts(batch_df), batch)

    conf = snapshots.sparkSession.conf
    configured_provider = conf.get(STATE_STORE_PROVIDER_KEY, None)
    conf.set(STATE_STORE_PROVIDER_KEY, configured_provider or ROCKSDB_PROVIDER)
    try:
        return for_each_batch(
            increments,
            warehouse.checkpoint("vacancy_counts"),
            merge_counts,
            trigger_interval,
        )
    finally:
        if configured_provider is None:
            conf.unset(STATE_STORE_PROVIDER_KEY)


def geocode_address_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    resolver: Resolver,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a geocode for each streamed address that has none. Replaying a batch is idempotent."""

    def geocode_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        append_geocodes_micro_batch(
            warehouse, addresses.unique_addresses(batch_df), resolver
        )

    return for_each_batch(
        stream, warehouse.checkpoint("geocodes"), geocode_batch, trigger_interval
    )
