from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from platbook.jobs.history import extend_vacancy_sketches
from platbook.plans.definitions import load_sql_definition
from platbook.plans.quality.queries import key_count_estimate
from platbook.plans.sales.queries import sale_price_quantiles
from platbook.schemas import SALES
from platbook.sources.warehouse import Warehouse
from platbook.transforms import estimates
from tests.support import connect_duckdb, create_dataframe, quarter, collect_sorted_rows


def assert_close_counts(estimated_counts, data_dir, exact_sql):
    with connect_duckdb(data_dir) as connection:
        expected = {
            row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2)
            for row in connection.sql(exact_sql).fetchall()
        }
    assert {row[:-1]: row[-1] for row in estimated_counts.collect()} == expected


def test_key_estimates_approximate_exact_counts(spark, large_data):
    exact_sql = """
        SELECT start_date, count(*), count(DISTINCT address_key) FROM address_snapshots GROUP BY ROLLUP (start_date)
    """
    assert_close_counts(key_count_estimate(spark, large_data), large_data, exact_sql)


def test_key_estimates_ignore_duplicates_and_row_order(spark, large_data):
    snapshots = spark.read.parquet(f"{large_data}/address_snapshots.parquet")
    variants = snapshots.coalesce(1), snapshots.union(snapshots).repartition(7)
    baseline, shuffled = (
        collect_sorted_rows(estimates.key_count_estimate(df).drop("row_count"))
        for df in variants
    )
    assert baseline == shuffled


def test_key_estimates_handle_empty_input_and_null_keys(spark, inputs, empty_data):
    assert key_count_estimate(spark, empty_data).collect() == [(None, 0, 0)]
    null_key_data = inputs(address_snapshots=[quarter(2024, 1)])
    assert collect_sorted_rows(key_count_estimate(spark, null_key_data)) == [
        (None, 1, 0),
        (date(2024, 1, 1), 1, 0),
    ]


def test_vacancy_sketches_are_updated_incrementally(spark, large_data):
    warehouse = Warehouse(spark, large_data)
    for year_filter in ("<= 2022", ">= 2022"):
        snapshots = warehouse.inputs.read("address_snapshots").where(
            f"year(start_date) {year_filter}"
        )
        extend_vacancy_sketches(warehouse, snapshots)
    exact_sql = """
        SELECT zip_code, year(start_date) AS snapshot_year, count(DISTINCT address_key) FROM address_snapshots
        WHERE address_key IS NOT NULL AND zip_code IS NOT NULL AND address_vacancy_indicator = 'Y'
        GROUP BY CUBE (zip_code, snapshot_year)
    """
    assert_close_counts(
        estimates.vacant_address_estimates(warehouse.vacancy_sketches.read()),
        large_data,
        exact_sql,
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, large_data):
    groups = defaultdict(list)
    with connect_duckdb(large_data) as connection:
        prices_sql = f"SELECT property_class_code, year(sale_date), amt_sale_price FROM ({load_sql_definition('current_sales')})"
        prices_sql += " WHERE amt_sale_price > 0 AND sale_date IS NOT NULL"
        for property_class, year, price in connection.sql(prices_sql).fetchall():
            groups[property_class, year].append(price)
    quantiles = sale_price_quantiles(spark, large_data).collect()
    assert {row[:3] for row in quantiles} == {
        (*group, pct) for group in groups for pct in (10, 25, 50, 75, 90)
    }
    for property_class, year, pct, sale_count, price in quantiles:
        prices = groups[property_class, year]
        assert sale_count == len(prices) and price in prices
        assert (
            sum(other < price for other in prices) <= (pct + 1) / 100 * sale_count + 1
        )
        assert (
            sum(other <= price for other in prices) >= (pct - 1) / 100 * sale_count - 1
        )


def test_quantile_sketch_preserves_precision_of_max_price(spark):
    price = Decimal("9999999999999999.99")
    sales = create_dataframe(
        spark,
        SALES,
        [{"sale_id": 1, "sale_date": date(2024, 1, 1), "amt_sale_price": price}],
    )
    assert collect_sorted_rows(
        estimates.sale_price_quantiles(sales, [50]), "price"
    ) == [(price,)]
