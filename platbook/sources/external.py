"""Tables stored outside the warehouse, in a relational database or a Spark catalog schema."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platbook.functions.logic import any_of
from platbook.schemas import POINT
from platbook.sources.frames import create_local_dataframe
from platbook.sources.scratch import scratch_path
from platbook.sources.table import StagedWrite, Table


class TableStore(Protocol):
    """Common interface for `Database` and `CatalogSchema`."""

    def read(self, table: str, key: str | None = None) -> DataFrame:
        """Read the table. `key` is an integer column that may be used to partition the read."""

    def replace(self, table: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""

    def append(self, table: str, rows: DataFrame) -> None:
        """Append `rows` to the table, creating it if it does not exist."""


@dataclass(frozen=True)
class CatalogSchema:
    """An existing Spark catalog schema, such as 'archive' or 'lake.archive'."""

    spark: SparkSession
    name: str

    def read(self, table: str, key: str | None = None) -> DataFrame:
        return self.spark.table(f"{self.name}.{table}")

    def replace(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").saveAsTable(f"{self.name}.{table}")

    def append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").saveAsTable(f"{self.name}.{table}")


@contextmanager
def scratch_schema(spark: SparkSession) -> Iterator[CatalogSchema]:
    """Create a schema in scratch space and drop it on exit. It needs no database server and works on any cluster."""
    name = f"platbook_{uuid4().hex}"
    spark.sql(
        f"CREATE SCHEMA {name} LOCATION {{folder}}",
        folder=scratch_path(spark, "schema"),
    )
    try:
        yield CatalogSchema(spark, name)
    finally:
        spark.sql(f"DROP SCHEMA {name} CASCADE")


class ExternalTable:
    """Adapter that exposes a `TableStore` table as a warehouse `Table`, creating it if it does not exist.

    Rows are staged in scratch space before being written to the store. As a result, they can be derived from the
    table itself, a failed computation leaves the table unchanged, and the store needs no staging table. Point
    structs are flattened into three columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: TableStore,
        name: str,
        schema: StructType,
        key: str,
    ):
        self.spark, self.schema = spark, schema
        self._store = store
        self._name = name
        self._key = key
        self._points = [field.name for field in schema if field.dataType == POINT]
        store.append(name, self._flattened(create_local_dataframe(spark, [], schema)))

    def read(self) -> DataFrame:
        """Read the table lazily. The DataFrame reflects the table's contents at execution time."""

        def build_point_struct(name: str) -> Column:
            columns = [F.col(f"{name}_{field}").alias(field) for field in POINT.names]
            return F.when(
                any_of(column.isNotNull() for column in columns), F.struct(*columns)
            )

        stored_df = self._store.read(self._name, self._key)
        return stored_df.withColumns(
            {name: build_point_struct(name) for name in self._points}
        ).select(*self.schema.names)

    def draft(
        self,
        rows: DataFrame,
        notes: Sequence[str] = (),
        held_back: Column | None = None,
        **conditions: Column,
    ) -> StagedWrite:
        staging_table = Table(
            self.spark, scratch_path(self.spark, self._name), self.schema
        )
        return staging_table.draft(rows, notes, held_back, **conditions)

    def replace(
        self, rows: DataFrame | StagedWrite, **conditions: Column
    ) -> dict[str, int]:
        return self._send(self._store.replace, rows, conditions)

    def append(
        self, rows: DataFrame | StagedWrite, **conditions: Column
    ) -> dict[str, int]:
        return self._send(self._store.append, rows, conditions)

    def _send(
        self,
        write_fn: Callable,
        rows: DataFrame | StagedWrite,
        conditions: dict[str, Column],
    ) -> dict[str, int]:
        staged_write = (
            rows if isinstance(rows, StagedWrite) else self.draft(rows, **conditions)
        )
        write_fn(
            self._name, self._flattened(staged_write.read().select(*self.schema.names))
        )
        return staged_write.counts

    def _flattened(self, rows: DataFrame) -> DataFrame:
        flat_columns = {
            f"{name}_{field}": F.col(name)[field]
            for name in self._points
            for field in POINT.names
        }
        return rows.withColumns(flat_columns).drop(*self._points)
