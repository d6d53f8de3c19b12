"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from platbook.plans.common import CITY, address_table, delivered_rows
from platbook.sources.folder import DataFolder
from platbook.sources.warehouse import Warehouse
from platbook.transforms import addresses, geocoding, linking, sales, vacancy
from tests.support import assert_rows_equal, get_physical_plan

CORE_PLANS = {
    "parsing": delivered_rows,
    "addresses": address_table,
    "states": lambda data: addresses.state_history(data.read("address_snapshots")),
    "cache": lambda data: geocoding.geocode_from_cache(
        address_table(data), data.read("geocode_cache")
    ),
    "ranges": lambda data: geocoding.geocode_by_street_range(
        address_table(data), data.read("street_ranges")
    ),
    "points": lambda data: geocoding.with_points(data.read("geocodes")),
    "links": lambda data: linking.build_link_table(
        address_table(data), data.read("parcels"), CITY
    ),
}


@pytest.fixture
def data(spark, tiny_data):
    return DataFolder(spark, tiny_data)


@pytest.mark.parametrize("name", CORE_PLANS)
def test_core_plans_avoid_python_udfs_cross_joins_and_single_partitions(data, name):
    plan = get_physical_plan(CORE_PLANS[name](data))
    assert not re.search("EvalPython|MapIn|Cartesian|NestedLoop|SinglePartition", plan)


def test_state_history_without_skew_uses_one_shuffle(data):
    assert (
        get_physical_plan(
            addresses.state_history(data.read("address_snapshots"))
        ).count("Exchange")
        == 1
    )


def test_hot_key_is_reduced_to_two_rows_per_quarter_before_window(
    cramped_spark, tiny_data
):
    snapshots = DataFolder(cramped_spark, tiny_data).read("address_snapshots")
    skewed_df = snapshots.withColumns(
        {"address_key": F.lit(1), "walk_sequence": F.xxhash64("address_key")}
    )
    runs = addresses.state_history(skewed_df)
    run_count = len(runs.collect())
    row_count_match = re.search(
        r"Window.*?rowCount=(\d+)", get_physical_plan(runs, "formatted"), re.DOTALL
    )
    assert (
        int(row_count_match[1])
        == 2 * snapshots.select("start_date").distinct().count()
        < run_count / 10
    )


def test_hot_key_filter_is_pushed_down_to_scan(cramped_spark, tiny_data):
    plan = get_physical_plan(
        addresses.state_history(
            DataFolder(cramped_spark, tiny_data).read("address_snapshots")
        ),
        "formatted",
    )
    assert (
        re.search(r"PushedFilters: .*In\(address_key", plan) and "Broadcast" not in plan
    )


def test_building_vacancy_without_skew_uses_one_shuffle_and_one_sort(data):
    plan = get_physical_plan(vacancy.building_vacancy(data.read("address_snapshots")))
    assert plan.count("Exchange") == plan.count("Sort [") == 1


def test_latest_vacancy_prunes_address_columns(data):
    snapshots = data.read("address_snapshots")
    pruned_df = addresses.addresses_with_vacancy(snapshots, fields=())
    assert "street_name" not in get_physical_plan(pruned_df, "formatted")
    assert_rows_equal(
        pruned_df,
        addresses.addresses_with_vacancy(snapshots).select(*pruned_df.columns),
    )


def test_link_table_scans_snapshots_once(data):
    links = CORE_PLANS["links"](data)
    links.collect()
    assert (
        len(
            re.findall(r"FileScan parquet \[[^]]*address_key", get_physical_plan(links))
        )
        == 1
    )


def test_vacancy_spells_read_three_columns_and_push_down_filter(data):
    plan = get_physical_plan(
        vacancy.vacancy_spells(data.read("address_snapshots")), "formatted"
    )
    assert (
        "ReadSchema: struct<address_vacancy_indicator:string,address_key:bigint,start_date:date>"
        in plan
    )
    assert "IsNotNull(address_key)" in plan


def test_current_sales_prunes_columns_after_last_requested(data):
    plan = get_physical_plan(
        sales.current_sales(data.read("property_sales"), "sale_date"), "formatted"
    )
    assert "sale_date" in plan and "grantor" not in plan


def test_quarter_filter_prunes_snapshot_partitions(spark, data):
    table = Warehouse(spark, data.root).address_snapshots
    table.replace(delivered_rows(data))
    plan = get_physical_plan(
        table.read().where(F.col("start_date") == date(2025, 1, 1)), "formatted"
    )
    assert re.search(r"PartitionFilters: .*2025-01-01", plan)
