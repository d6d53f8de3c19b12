"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platbook.plans.definitions import load_sql_definition
from platbook.sources.frames import create_local_dataframe

INPUT_TABLES = (
    "deliveries",
    "field_references",
    "snapshot_lines",
    "sale_csv_records",
    "address_snapshots",
    "property_sales",
    "parcels",
    "geocodes",
    "geocode_cache",
    "street_ranges",
    "link_reviews",
    "address_labels",
    "owner_reviews",
)


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def create_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark,
        [
            [*map(row.get, schema.names)] if isinstance(row, dict) else row
            for row in rows
        ],
        schema,
    )


def write_input_tables(folder: Path, template_dir: str, **tables: list[dict]) -> str:
    """Write the input tables to `folder` using the schemas in `template_dir`. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        schema = pq.read_schema(f"{template_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def quarter(year: int, number: int) -> dict[str, date]:
    next_quarter_start = date(year + number // 4, number % 4 * 3 + 1, 1)
    return {
        "start_date": date(year, number * 3 - 2, 1),
        "end_date": next_quarter_start - timedelta(days=1),
    }


def collect_sorted_rows(result: DataFrame | Iterable, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).collect()

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(map(tuple, result), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    def values_equal(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql_definition(
    df: DataFrame, name: str, data_dir: str | Path
) -> None:
    """Compare column names, types and rows with the named SQL definition."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(name))
        duckdb_to_spark_types = {"VARCHAR": "string", "INTEGER": "int"}
        types = [
            duckdb_to_spark_types.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def write_delivery_files(data_dir: str, root: Path) -> str:
    """Write the deliveries in `data_dir` as raw files under `root`, with their manifests and specs."""
    root.mkdir()
    with connect_duckdb(data_dir) as connection:
        for name, spec in connection.sql("FROM field_references").fetchall():
            (root / name).write_text(spec, encoding="utf-8")
        for feed in ("address", "sale"):
            columns = "start_date, end_date, field_reference, file_path AS path"
            manifest_sql = f"SELECT {columns} FROM deliveries WHERE feed = '{feed}'"
            connection.sql(manifest_sql).write_csv(str(root / f"{feed}.csv"))
        contents = connection.sql(
            "FROM snapshot_lines UNION ALL FROM sale_csv_records ORDER BY 1"
        ).fetchall()
        for file_path, header in connection.sql(
            "SELECT file_path, header_line FROM deliveries"
        ).fetchall():
            lines = ([header] if header else []) + [
                text for _, path, text in contents if path == file_path
            ]
            (root / file_path).parent.mkdir(parents=True, exist_ok=True)
            (root / file_path).write_text(
                "".join(f"{line}\n" for line in lines), encoding="utf-8"
            )
    return str(root)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. If the DataFrame has been collected, this is the final AQE plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )
    return plan.split("== Initial Plan ==")[0]
