"""Check input row counts and shuffle skew using task metrics from Spark's event log."""

import json
from collections import defaultdict
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from platbook.jobs import geocode, history, ingest
from platbook.plans.geocoding.queries import point_backfill
from platbook.schemas import SNAPSHOTS
from platbook.settings import HOT_KEY_ROWS, ROWS_PER_SORT_TASK
from platbook.sources.folder import read_stream
from platbook.sources.inbox import TableInbox
from platbook.sources.scratch import materialize
from platbook.sources.warehouse import Warehouse
from platbook.streaming.addresses import track_states
from platbook.transforms.addresses import unique_addresses
from platbook.transforms.geocoding import (
    build_address_requests,
    build_range_resolver,
    filter_street_addresses,
)
from platbook.transforms.relinking import link_by_outline
from platbook.transforms.vacancy import building_vacancy
from tests.support import (
    create_dataframe,
    get_physical_plan,
    quarter,
    collect_sorted_rows,
)


@pytest.fixture
def measured(spark, tmp_path_factory):
    """Return a context manager that records file input rows (`rows_read`) and per-task shuffle rows read by stage (`dealt`)."""

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener_args = jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", *listener_args, conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        metrics = SimpleNamespace(rows_read=0, dealt=defaultdict(list))
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "test").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
                metrics.dealt[event["Stage ID"]].append(
                    task_metrics["Shuffle Read Metrics"]["Total Records Read"]
                )

    return capture_metrics


def test_address_deliveries_are_read_once(spark, small_data, measured):
    warehouse = Warehouse(spark, small_data)
    with measured() as metrics:
        ingest.load_snapshots(warehouse, TableInbox(warehouse.inputs))
    assert (
        1 <= metrics.rows_read / warehouse.inputs.read("snapshot_lines").count() < 1.1
    )


def test_incremental_history_merge_reads_fewer_rows_than_full_rebuild(
    spark, small_data, measured
):
    warehouse = Warehouse(spark, small_data)
    warehouse.address_snapshots.replace(warehouse.address_snapshots.read())
    history.rebuild_states(warehouse)
    changes = ingest.merge_snapshots(warehouse, TableInbox(warehouse.inputs)).details[
        "periods"
    ]
    with measured() as merge_metrics:
        history.update_states(warehouse, changes)
    with measured() as rebuild_metrics:
        history.rebuild_states(warehouse)
    assert merge_metrics.rows_read < rebuild_metrics.rows_read


def test_late_row_update_reads_only_affected_bucket(
    spark, small_data, tmp_path, measured
):
    warehouse = Warehouse(spark, small_data)
    landing_dir = str(tmp_path / "landing")
    snapshots = warehouse.inputs.read("address_snapshots")
    snapshots.write.parquet(landing_dir)
    track_states(read_stream(spark, landing_dir), warehouse).awaitTermination()
    late_df = (
        snapshots.where("year(start_date) = 2020")
        .orderBy(F.asc_nulls_last("address_key"))
        .limit(1)
    )
    late_df.withColumn("route_num", F.lit("LATE")).write.mode("append").parquet(
        landing_dir
    )
    with measured() as metrics:
        track_states(read_stream(spark, landing_dir), warehouse).awaitTermination()
    assert warehouse.live_states.read().where("route_num = 'LATE'").count() == 1
    assert metrics.rows_read < snapshots.count() / 8


def test_large_snapshot_batch_has_bounded_rows_per_sort_task(
    spark, small_data, tmp_path, measured
):
    session = spark.newSession()
    landing_dir = str(tmp_path / "landing")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(ROWS_PER_SORT_TASK.key, 1_000)
    session.conf.set(HOT_KEY_ROWS.key, 500)
    warehouse = Warehouse(session, small_data)
    original_conf = session.conf.getAll
    warehouse.inputs.read("address_snapshots").repartition(16).write.parquet(
        landing_dir
    )
    with measured() as metrics:
        track_states(read_stream(session, landing_dir), warehouse).awaitTermination()
    assert (
        max(map(max, metrics.dealt.values()))
        < warehouse.live_observations.read().count() / 4
    )
    assert session.conf.getAll == original_conf


def test_large_building_does_not_cause_task_skew(spark, measured):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(HOT_KEY_ROWS.key, 500)
    rows = [
        {
            **quarter(2022, 1),
            "street_num": "1",
            "street_name": street,
            "secondary_unit_number": str(unit),
        }
        for street, num_units in [("OAK", 2_000), ("ELM", 20)]
        for unit in range(num_units)
    ]
    with measured() as metrics:
        buildings = building_vacancy(create_dataframe(session, SNAPSHOTS, rows))
        assert collect_sorted_rows(buildings, "street_name", "units") == [
            ("ELM", 20),
            ("OAK", 2_000),
        ]
    assert max(map(max, metrics.dealt.values())) < 500


def test_duplicate_outlines_and_points_do_not_cause_task_skew(spark, measured):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    locations = session.range(6_000).withColumn(
        "x", F.expr("if(id % 3 = 0, 1, id + 1) / 1000")
    )
    vertex_exprs = (
        f"named_struct('x', x + {dx / 4000}, 'y', {1 + dy / 4000}D)"
        for dx, dy in [(-1, -1), (1, -1), (0, 1)]
    )
    parcels = locations.selectExpr(
        "string(id) AS parcel_id", f"array({', '.join(vertex_exprs)}) AS outline"
    )
    with measured() as metrics:
        links = link_by_outline(
            locations.selectExpr(
                "id AS address_key", "x AS longitude", "1D AS latitude"
            ),
            parcels,
        )
        assert sum(row.parcels == 2_000 for row in links.collect()) == 2_000
    assert (
        max(
            max(rows_per_task) / sum(rows_per_task)
            for rows_per_task in metrics.dealt.values()
            if sum(rows_per_task) > 1_000
        )
        < 0.15
    )


def test_micro_batch_shuffles_only_matching_geocodes_and_cache_entries(
    spark, large_data, measured
):
    warehouse = Warehouse(spark, large_data)
    existing_geocodes = warehouse.geocodes.read()
    cache = warehouse.geocode_cache.read()
    addresses = filter_street_addresses(
        unique_addresses(warehouse.address_snapshots.read())
    )
    batch_df = materialize(
        addresses.join(existing_geocodes, "address_key", "left_anti").limit(5)
    )
    null_geocode_columns = dict.fromkeys(
        ["latitude", "longitude", "confidence"], F.lit(None).cast("double")
    )
    with measured() as metrics:
        geocode.append_geocodes_micro_batch(
            warehouse,
            batch_df,
            lambda requests: requests.withColumns(null_geocode_columns),
        )
    assert warehouse.geocodes.read().count() == existing_geocodes.count() + 5
    assert (
        sum(map(sum, metrics.dealt.values()))
        < min(existing_geocodes.count(), cache.count()) / 20
    )


def test_range_resolver_does_not_rescan_street_ranges(spark, tiny_data):
    warehouse = Warehouse(spark, tiny_data)
    street_ranges = warehouse.inputs.read("street_ranges")
    resolved_df = build_range_resolver(street_ranges)(
        build_address_requests(unique_addresses(warehouse.address_snapshots.read()))
    )
    assert resolved_df.where(F.isnotnull("latitude")).count() > 0
    assert not set(resolved_df.inputFiles()) & set(street_ranges.inputFiles())


def test_point_backfill_uses_no_join(spark, tiny_data):
    assert "Join" not in get_physical_plan(point_backfill(spark, tiny_data))
