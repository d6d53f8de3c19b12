"""Tests for job outputs, reported metrics, idempotency and recovery after interruption."""

from functools import partial
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platbook.cli import main
from platbook.jobs import geocode, history, ingest
from platbook.operators.batch_calls import CallLimits
from platbook.plans.common import address_table, delivered_rows, build_offline_resolver
from platbook.plans.definitions import load_sql_definition
from platbook.plans.loading.queries import (
    run_all_tasks,
    run_phase_strict,
    run_tasks_on_database,
)
from platbook.schemas import ADDRESSES, GEOCODE_RESPONSE
from platbook.sources.geocoders import CensusGeocoder, DryRunGeocoder
from platbook.sources.inbox import TableInbox
from platbook.sources.warehouse import Warehouse
from platbook.transforms.geocoding import flatten_points
from tests.support import (
    assert_matches_sql_definition,
    connect_duckdb,
    create_dataframe,
    quarter,
    collect_sorted_rows,
    write_delivery_files,
)


@pytest.fixture
def warehouse(spark, tiny_data, tmp_path):
    return Warehouse(spark, tiny_data, str(tmp_path / "warehouse"))


def count(connection, query_name, condition="true"):
    return connection.sql(
        f"SELECT count(*) FROM ({load_sql_definition(query_name)}) WHERE {condition}"
    ).fetchall()[0][0]


def size(connection, table):
    return connection.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]


def test_load_sales_is_idempotent_and_reports_rejections(warehouse, tiny_data):
    first_run, second_run = (
        ingest.load_sales(warehouse, TableInbox(warehouse.inputs)) for _ in range(2)
    )
    with connect_duckdb(tiny_data) as connection:
        assert (
            first_run.rows
            == count(connection, "sales_ingest") - size(connection, "property_sales")
            > 0
        )
        assert (
            len(first_run.details["refused"])
            == count(connection, "sales_load_plan", "load_action = 'refuse'")
            > 0
        )
    assert second_run.rows == 0
    assert_matches_sql_definition(
        warehouse.property_sales.read(), "sales_ingest", tiny_data
    )


def test_merge_states_is_idempotent(warehouse, tiny_data):
    history.rebuild_states(warehouse)
    for _ in range(2):
        history.merge_states(warehouse, TableInbox(warehouse.inputs))
    assert_matches_sql_definition(
        warehouse.address_snapshots.read(), "snapshot_merge_deliveries", tiny_data
    )
    assert_matches_sql_definition(
        warehouse.address_states.read(), "state_history_merge", tiny_data
    )


def test_address_upsert_reports_insert_and_update_counts(warehouse, tiny_data):
    history.rebuild_addresses(warehouse)
    first_run, second_run = (
        history.upsert_addresses(warehouse, delivered_rows(warehouse.inputs))
        for _ in range(2)
    )
    with connect_duckdb(tiny_data) as connection:
        assert first_run.rows == count(
            connection, "unique_addresses_upsert", "change_type = 'inserted'"
        )
        assert (
            first_run.details["updated"]
            == count(connection, "unique_addresses_upsert", "change_type = 'updated'")
            > 0
        )
    assert (second_run.rows, second_run.details["updated"]) == (0, 0)


@pytest.fixture(scope="module")
def results(tiny_data):
    """Compute the expected results of the eight tasks by chaining their SQL definitions."""
    with connect_duckdb(tiny_data) as connection:

        def materialize(table, query_name, columns="*"):
            connection.sql(
                f"CREATE TABLE {query_name}_result AS SELECT {columns} FROM ({load_sql_definition(query_name)})"
            )
            connection.sql(
                f"CREATE OR REPLACE VIEW {table} AS FROM {query_name}_result"
            )

        materialize("address_snapshots", "snapshot_ingest")
        expected_counts = [
            count(connection, "sales_ingest") - size(connection, "property_sales"),
            size(connection, "address_snapshots"),
            count(connection, "state_history"),
            count(connection, "unique_addresses"),
            count(connection, "stream_geocode"),
        ]
        materialize(
            "geocodes",
            "geocode_incremental",
            "*, {'x': geom_x, 'y': geom_y, 'srid': geom_srid} AS geom",
        )
        retained_count = size(
            connection, "geocodes WHERE geocode_method IS DISTINCT FROM 'unresolved'"
        )
        matched_count = count(connection, "parcel_link", "match_score = 1")
        expected_counts += [
            count(connection, "geocode_recovery") - retained_count,
            matched_count,
            0,
        ]
    task_names = [
        "sales_ingest",
        "snapshot_ingest",
        "state_history",
        "unique_addresses",
    ]
    task_names += [
        "geocode_incremental",
        "geocode_recovery",
        "parcel_link",
        "point_backfill",
    ]
    return [
        (*result, True, None)
        for result in zip(
            task_names, range(1, 9), [1, 1, 1, 1, 2, 2, 2, 3], expected_counts
        )
    ]


def test_all_tasks_consume_upstream_outputs(spark, tiny_data, results):
    assert run_all_tasks(spark, tiny_data).collect() == results


def test_strict_run_replaces_snapshots_when_all_lines_are_valid(
    spark, inputs, tiny_data
):
    manifest = {
        n: pq.read_table(f"{tiny_data}/{n}.parquet").to_pylist()
        for n in ("deliveries", "field_references")
    }
    path = next(
        delivery["file_path"]
        for delivery in manifest["deliveries"]
        if delivery["feed"] == "address"
    )
    existing_snapshots = [{"address_key": key, **quarter(2020, 1)} for key in (1, 2, 3)]
    lines = [{"line_id": 1, "file_path": path, "line_text": "1"}]
    data_dir = inputs(
        **manifest, address_snapshots=existing_snapshots, snapshot_lines=lines
    )
    assert run_phase_strict(spark, data_dir).collect() == [
        ("sales_ingest", 1, 0, 0, True, None),
        ("snapshot_ingest", 2, 1, 1, True, None),
        ("state_history", 3, 1, 1, True, None),
        ("unique_addresses", 4, 1, 1, True, None),
    ]


def test_strict_failure_preserves_snapshots_and_runs_downstream_tasks(
    spark, small_data
):
    sales, snapshots, states, addresses = run_phase_strict(spark, small_data).collect()
    assert [task.success for task in (sales, snapshots, states, addresses)] == [
        True,
        False,
        True,
        True,
    ]
    with connect_duckdb(small_data) as connection:
        _, field, _, value, _ = min(
            connection.sql(load_sql_definition("snapshot_violations")).fetchall()
        )
        assert field in snapshots.error and value in snapshots.error
        assert (snapshots.rows_inserted, snapshots.table_rows) == (
            0,
            size(connection, "address_snapshots"),
        )
        assert (
            states.rows_inserted
            == states.table_rows
            == count(connection, "state_history")
        )
        assert sales.table_rows == count(connection, "sales_ingest")


def test_cli_loads_files_and_exits_nonzero_on_failure(
    spark, small_data, tmp_path, capsys
):
    warehouse_dir = str(tmp_path / "warehouse")
    delivery_dir = write_delivery_files(small_data, tmp_path / "files")
    command = [
        "run",
        "--data",
        small_data,
        "--warehouse",
        warehouse_dir,
        "--files",
        delivery_dir,
        "--task",
        "snapshot_ingest",
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    loaded_df = Warehouse(spark, small_data, warehouse_dir).address_snapshots.read()
    assert_matches_sql_definition(loaded_df, "snapshot_ingest", small_data)

    assert (
        main(
            [
                "query",
                "current_sales",
                "--data",
                small_data,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_matches_sql_definition(
        spark.read.parquet(str(tmp_path / "out")), "current_sales", small_data
    )
    assert (
        main(
            [
                "sql",
                "SELECT -count(*) FROM address_snapshots",
                "--data",
                small_data,
                "--warehouse",
                warehouse_dir,
            ]
        )
        == 0
    )
    assert f"-{loaded_df.count()}|" in capsys.readouterr().out
    assert main(["list"]) == 0 and "title_chains" in capsys.readouterr().out


class TestGeocoding:
    @pytest.fixture
    def addresses(self, spark):
        house_numbers = {1: "1", 2: "2", 3: "3", 4: "3", 5: "5A", 6: "6", None: "7"}
        rows = [
            {"address_key": key, "street_num": number, "street_name": "Oak"}
            for key, number in house_numbers.items()
        ]
        return create_dataframe(
            spark,
            ADDRESSES,
            [*rows, {"address_key": 8, "street_num": "8", "street_name": "PO BOX"}],
        )

    @pytest.fixture
    def town(self, spark, inputs):
        request = {"house_number": "2", "street_name": "oak "}
        response = {"latitude": 2.0, "longitude": 3.0}
        cache_entry = {"entry_id": 1, "cached_at": 0, **request, **response}
        existing_geocodes = [
            {"address_key": 1, "geocode_method": "unresolved"},
            {"address_key": 6, "latitude": 6.0, "longitude": 7.0},
        ]
        return Warehouse(
            spark, inputs(geocode_cache=[cache_entry], geocodes=existing_geocodes)
        )

    def test_resolver_receives_each_pending_cache_miss_once(self, town, addresses):
        requested_numbers = []

        def resolver(requests_df):
            requested_numbers.extend(collect_sorted_rows(requests_df, "house_number"))
            return requests_df.where("house_number = '3'").withColumns(
                dict.fromkeys(GEOCODE_RESPONSE.names, F.lit("1"))
            )

        assert [
            geocode.geocode_pending(town, addresses, resolver).rows for _ in range(2)
        ] == [4, 0]
        assert requested_numbers == [("3",), ("5A",)]
        assert collect_sorted_rows(
            town.geocodes.read(), "address_key", "geocode_method", "geom.x"
        ) == [
            (1, "unresolved", None),
            (2, "cache", 3.0),
            (3, "resolver", 1.0),
            (4, "resolver", 1.0),
            (5, "unresolved", None),
            (6, None, 7.0),
        ]

    def test_invalid_responses_are_not_stored(self, town, addresses):
        def resolver(requests_df):
            return requests_df.withColumns(
                dict.fromkeys(GEOCODE_RESPONSE.names, F.col("street_name"))
            )

        with pytest.raises(Exception, match="latitude must be double, found 'OAK'"):
            geocode.geocode_pending(town, addresses, resolver)
        assert town.geocodes.read().count() == 2

    def test_recovery_retries_unresolved_rows_and_keeps_null_methods(
        self, town, addresses
    ):
        result = geocode.recover_unresolved(town, addresses)
        assert (result.rows, result.details["rows_deleted"]) == (5, 1)
        assert geocode.backfill_points(town).rows == 0

    def test_service_responses_are_cached_and_failures_stay_pending(
        self, town, addresses
    ):
        result = geocode.append_geocodes(
            town, addresses, geocode.service_resolver(town, DryRunGeocoder)
        )
        assert (result.rows, result.details["still_pending"]) == (3, 1)
        entries = collect_sorted_rows(
            town.geocode_cache.read(), "house_number", "entry_id"
        )
        assert [number for number, _ in entries] == ["2", "3"] and entries[1][
            1
        ] > entries[0][1]

    def test_only_failed_calls_are_retried(self, town, addresses):
        class LenientGeocoder(DryRunGeocoder):
            def send(self, requests):
                return super().send(requests.assign(house_number="0"))

        assert (
            geocode.call_geocoder(town, addresses, DryRunGeocoder)
            .where("error IS NOT NULL")
            .count()
            == 1
        )
        calls_df = geocode.call_geocoder(
            town, addresses.where("address_key > 3"), LenientGeocoder
        )
        assert collect_sorted_rows(
            calls_df, "house_number", "addresses", "latitude", "error"
        ) == [
            ("3", 1, 41 + 3 / 1024, None),
            ("5A", 1, 41, None),
            ("6", 1, 41 + 6 / 1024, None),
        ]

    def test_outage_preserves_completed_batches(self, town, addresses, tmp_path):
        def create_client_once():
            if (tmp_path / "opened").exists():
                raise ConnectionError("down")
            (tmp_path / "opened").touch()
            return DryRunGeocoder()

        with pytest.raises(Exception, match="down"):
            geocode.call_geocoder(
                town, addresses, create_client_once, CallLimits(clients=1), batch_rows=2
            )
        assert town.service_calls.read().count() == 2
        assert geocode.call_geocoder(town, addresses, DryRunGeocoder).count() == 4
        assert town.service_calls.read().where("error IS NULL").count() == 3

    def test_http_responses_are_written_to_geocodes_table(self, town, addresses):
        def fake_connect(host, timeout):
            # Stub the service with a synthetic response so no connection is opened.
            response = SimpleNamespace(
                status=200, read=lambda: b'0,3 OAK,Match,Exact,3 OAK,"-38.5,41.25"'
            )
            return SimpleNamespace(
                request=lambda *_: None,
                getresponse=lambda: response,
                close=lambda: None,
            )

        resolver = geocode.service_resolver(
            town,
            partial(CensusGeocoder, "https://geocoder.invalid", connect=fake_connect),
        )
        geocode.append_geocodes(town, addresses.where("street_num = '3'"), resolver)
        resolved_df = town.geocodes.read().where("geocode_method = 'resolver'")
        assert collect_sorted_rows(resolved_df, "address_key", "latitude") == [
            (3, 41.25),
            (4, 41.25),
        ]

    def test_restart_resumes_interrupted_job(self, spark, tiny_data):
        warehouse = Warehouse(spark, tiny_data, start_empty=["geocodes"])
        addresses_df = address_table(warehouse.inputs)
        resolver = build_offline_resolver(warehouse.inputs)

        def fail_on_third_batch(requests_df):
            if len(warehouse.geocodes.rows_per_write()) == 2:
                raise OSError("stopped")
            return resolver(requests_df)

        with pytest.raises(OSError):
            geocode.geocode_pending(
                warehouse, addresses_df, fail_on_third_batch, batch_rows=10
            )
        saved_count = warehouse.geocodes.read().count()
        resumed_count = geocode.geocode_pending(warehouse, addresses_df, resolver).rows
        assert (
            0 < saved_count <= 20
            and saved_count + resumed_count == warehouse.geocodes.read().count()
        )
        assert_matches_sql_definition(
            flatten_points(warehouse.geocodes.read()), "geocode_restart", tiny_data
        )
