"""Streaming tests for out-of-order data and failures after a batch is written but before its checkpoint commit."""

import random
from itertools import count, groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from platbook.plans.common import address_table, build_offline_resolver
from platbook.schemas import KEY, SALES, STATES
from platbook.sources.folder import read_stream
from platbook.sources.inbox import TableInbox
from platbook.sources.manifest import ADDRESS_FEED, SALE_FEED
from platbook.sources.warehouse import Warehouse
from platbook.streaming import addresses, ingest, sinks
from platbook.transforms.geocoding import flatten_points
from tests.support import assert_matches_sql_definition, quarter


@pytest.fixture
def warehouse(spark, tiny_data, tmp_path):
    return Warehouse(
        spark, tiny_data, str(tmp_path / "warehouse"), start_empty=["geocodes"]
    )


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Stream rows in random order, one file per micro-batch. The second batch is applied, fails and is replayed."""
    batch_counter = count(1)

    def for_each_batch_with_failure(stream, checkpoint, apply, every):
        def apply_then_fail(batch_df, batch):
            apply(batch_df, batch)
            if next(batch_counter) == 2:
                raise OSError("stopped")

        return sinks.for_each_batch(stream, checkpoint, apply_then_fail, every)

    for module in (addresses, ingest):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch_with_failure)

    def run_stream(df, start_query):
        arrow_table = df.toArrow()
        landing_dir = tmp_path / "landing"
        shuffled_indices = random.Random(1).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        landing_dir.mkdir()
        for file_index in range(3):
            pq.write_table(
                arrow_table.take(shuffled_indices[file_index::3]),
                landing_dir / f"{file_index}.parquet",
            )
        with pytest.raises(StreamingQueryException, match="stopped"):
            start_query(
                read_stream(spark, str(landing_dir), files_per_batch=1)
            ).awaitTermination()
        start_query(
            read_stream(spark, str(landing_dir), files_per_batch=1)
        ).awaitTermination()
        assert next(batch_counter) == 5

    return run_stream


def test_snapshot_ingest_recovers_from_failure(warehouse, run_with_a_crash, tiny_data):
    deliveries = TableInbox(warehouse.inputs).deliveries(ADDRESS_FEED)
    lines = warehouse.inputs.read("snapshot_lines")
    run_with_a_crash(
        lines,
        lambda stream_df: ingest.ingest_snapshot_lines(
            stream_df, deliveries, warehouse
        ),
    )
    assert_matches_sql_definition(
        warehouse.live_snapshots.read(), "stream_snapshot_ingest", tiny_data
    )
    columns = "line_id", "field_name", "file_path", "raw_value", "expected_type"
    quarantined_df = warehouse.live_quarantine.read().select(*columns)
    assert_matches_sql_definition(quarantined_df, "snapshot_violations", tiny_data)


def test_sales_upsert_recovers_from_failure(warehouse, run_with_a_crash, tiny_data):
    deliveries = TableInbox(warehouse.inputs).deliveries(SALE_FEED)
    records = warehouse.inputs.read("sale_csv_records")
    run_with_a_crash(
        records,
        lambda stream_df: ingest.upsert_sale_records(stream_df, deliveries, warehouse),
    )
    current_sales = ingest.live_sales(warehouse).read().select(*SALES.names)
    assert_matches_sql_definition(current_sales, "stream_sales_upsert", tiny_data)


def test_address_tracking_recovers_from_failure(warehouse, run_with_a_crash, tiny_data):
    snapshots = warehouse.inputs.read("address_snapshots")
    run_with_a_crash(
        snapshots, lambda stream_df: addresses.track_addresses(stream_df, warehouse)
    )
    assert_matches_sql_definition(
        addresses.live_addresses(warehouse).read(), "stream_unique_addresses", tiny_data
    )


def test_state_tracking_recovers_from_failure(warehouse, run_with_a_crash, tiny_data):
    run_with_a_crash(
        warehouse.inputs.read("address_snapshots"),
        lambda stream_df: addresses.track_states(stream_df, warehouse),
    )
    assert_matches_sql_definition(
        addresses.live_states(warehouse).read().select(*STATES.names),
        "state_history",
        tiny_data,
    )


def test_state_tracking_handles_in_order_and_late_arriving_years(
    spark, warehouse, tiny_data, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    for year_condition in ("< 2020", "> 2020", "= 2020"):
        batch_df = warehouse.inputs.read("address_snapshots").where(
            f"year(start_date) {year_condition}"
        )
        batch_df.write.mode("append").parquet(landing_dir)
        addresses.track_states(
            read_stream(spark, landing_dir), warehouse
        ).awaitTermination()
    assert_matches_sql_definition(
        addresses.live_states(warehouse).read().select(*STATES.names),
        "state_history",
        tiny_data,
    )


@pytest.mark.parametrize("partitions", [8, 2 * addresses.NUM_KEY_BUCKETS])
def test_first_batch_writes_rows_clustered_by_key(
    spark, tiny_data, tmp_path, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    warehouse = Warehouse(session, tiny_data, str(tmp_path / "warehouse"))
    addresses.track_states(
        warehouse.inputs.stream("address_snapshots"), warehouse
    ).awaitTermination()
    files = Path(warehouse.live_observations.path).rglob("*.parquet")
    key_runs = [
        key
        for file in files
        for key, _ in groupby(pq.ParquetFile(file).read([KEY])[KEY].to_pylist())
    ]
    assert (
        len(key_runs)
        == warehouse.inputs.read("address_snapshots").select(KEY).distinct().count()
    )
    is_wrong_bucket = F.col("key_bucket") != F.pmod(
        F.xxhash64(KEY), addresses.NUM_KEY_BUCKETS
    )
    assert warehouse.live_observations.read().where(is_wrong_bucket).count() == 0


def test_state_tracking_handles_null_keys_duplicates_conflicts_and_empty_batches(
    spark, inputs, tmp_path
):
    rows = [
        {
            "address_key": key,
            **quarter(2022, quarter_num),
            "address_vacancy_indicator": flag,
            "street_name": name,
        }
        for key, num_copies in [(None, 4), (1, 2), (2, 1)]
        for quarter_num, flag, name in [
            (1, "N", "OAK"),
            (3, "N", None),
            (4, None, ""),
            (4, "", " "),
        ]
        * num_copies
    ]
    late_rows = [{"address_key": key, **quarter(2022, 2)} for key in (None, 1)]
    data_dir = inputs(address_snapshots=rows + late_rows)
    landing_dir = str(tmp_path / "landing")
    warehouse = Warehouse(spark, data_dir, str(tmp_path / "warehouse"))
    for batch_filter in (
        "false",
        "quarter(start_date) <> 2",
        "quarter(start_date) = 2",
    ):
        warehouse.inputs.read("address_snapshots").where(batch_filter).write.mode(
            "append"
        ).parquet(landing_dir)
        addresses.track_states(
            read_stream(spark, landing_dir), warehouse
        ).awaitTermination()
    assert_matches_sql_definition(
        addresses.live_states(warehouse).read().select(*STATES.names),
        "state_history",
        data_dir,
    )


def test_vacancy_counts_recover_from_failure(
    spark, warehouse, run_with_a_crash, tiny_data
):
    snapshots = warehouse.inputs.read("address_snapshots")
    run_with_a_crash(
        snapshots.union(snapshots),
        lambda stream_df: addresses.count_vacancies(stream_df, warehouse),
    )
    assert_matches_sql_definition(
        addresses.live_vacancy_counts(warehouse).read(),
        "stream_vacancy_counts",
        tiny_data,
    )
    assert spark.conf.get(addresses.STATE_STORE_PROVIDER_KEY, None) is None


def test_geocoding_recovers_from_failure(warehouse, run_with_a_crash, tiny_data):
    addresses_df = address_table(warehouse.inputs)
    resolver = build_offline_resolver(warehouse.inputs)
    run_with_a_crash(
        addresses_df.union(addresses_df),
        lambda stream_df: addresses.geocode_address_stream(
            stream_df, warehouse, resolver
        ),
    )
    assert_matches_sql_definition(
        flatten_points(warehouse.geocodes.read()), "geocode_restart", tiny_data
    )
