"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before writing the new ones, so a failed job loses the table.
Here each write goes to a new directory and is then committed by a small JSON version file that lists the
table's directories. Nothing is ever deleted or overwritten. Concurrent writers are not supported.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platbook.functions.logic import all_of, any_of
from platbook.sources.filesystem import SharedPath, escape_glob
from platbook.sources.frames import (
    create_local_dataframe,
    quoted,
    union_all,
    write_with_counts,
)

_STAGING_SUFFIX = "-held-back"


@dataclass(frozen=True)
class StagedWrite:
    """Rows written by `Table.draft` but not yet committed to a table version."""

    spark: SparkSession
    parent: str
    name: str
    schema: StructType
    counts: dict[str, int]

    def read(self, held_back: bool = False) -> DataFrame:
        """Read the staged rows, or the quarantined rows if `held_back` is true, including annotation columns."""
        if not self.counts["held_back" if held_back else "rows"]:
            return create_local_dataframe(self.spark, [], self.schema)
        path = f"{self.parent}/{self.name}{_STAGING_SUFFIX if held_back else ''}"
        return self.spark.read.schema(self.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a streaming micro-batch, making commits idempotent when Spark replays it."""

    stream: str
    number: int


@dataclass(frozen=True)
class PartitionChange:
    partition: tuple
    rows_removed: int
    rows_added: int


@dataclass(frozen=True)
class _WriteFolder:
    """The output directory of one write, and its partitions that later writes have superseded."""

    path: str
    rows: int = 0
    is_seed: bool = False
    replaced: list[list[str]] = field(default_factory=list)


@dataclass(frozen=True)
class _TableVersion:
    number: int
    folders: list[_WriteFolder]
    last_batches: dict[str, int]


class Table:
    """A versioned table at `path`. It reads as empty until the first write.

    If `seed` is given, the Parquet data at that path is the initial content. It is never copied or modified.
    Writes return their row count under 'rows', plus a count for each keyword condition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        seed: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        seed_folders = (
            [_WriteFolder(SharedPath(spark, seed).absolute(), is_seed=True)]
            if seed
            else []
        )
        self._known = _TableVersion(0, seed_folders, {})

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later writes don't affect the returned DataFrame."""
        return self._scan(self._latest().folders)

    def read_newest_write(self) -> DataFrame:
        """Read the rows of the latest non-empty write."""
        return self._scan(self._latest().folders[-1:])

    def is_empty(self) -> bool:
        """Return whether the table has neither a seed nor any committed rows."""
        return not self._latest().folders

    def rows_per_write(self) -> list[int]:
        """Return the row count of each write in the latest version, oldest first. A seed counts as 0."""
        return [folder.rows for folder in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """List directories orphaned by superseded or failed writes. Delete them only while no job is running."""
        referenced = {folder.path for folder in self._latest().folders}
        orphaned = set(SharedPath(self.spark, f"{self.path}/data").names()) - referenced
        return [f"{self.path}/data/{name}" for name in sorted(orphaned)]

    def draft(
        self,
        rows: DataFrame,
        notes: Sequence[str] = (),
        held_back: Column | None = None,
        **conditions: Column,
    ) -> StagedWrite:
        """Stage rows without committing them. The result can be inspected and then passed to any write method.

        `notes` lists extra annotation columns to store. Rows matching `held_back` are quarantined in a separate
        directory. Table reads exclude both, so one pass over expensive input yields data and validation results.
        """
        name = f"write={uuid4()}"
        data_dir = f"{self.path}/data"
        columns = [
            f"CAST({quoted(column.name)} AS {column.dataType.simpleString()})"
            for column in self.schema
        ] + [*notes]
        if held_back is None:
            counts = write_with_counts(
                rows, f"{data_dir}/{name}", conditions, columns, self.partition_by
            )
        else:
            write_id = name.removeprefix("write=")
            routed_df = rows.withColumn(
                "write",
                F.when(held_back, write_id + _STAGING_SUFFIX).otherwise(write_id),
            )
            conditions = {**conditions, "held_back": held_back}
            partition_columns = ["write", *self.partition_by]
            counts = write_with_counts(
                routed_df,
                data_dir,
                conditions,
                [*columns, "write"],
                partition_columns,
                mode="append",
            )
            counts["rows"] -= counts["held_back"]
        return StagedWrite(
            self.spark,
            data_dir,
            name,
            StructType([*self.schema, *(rows.schema[note] for note in notes)]),
            counts,
        )

    def replace(
        self,
        rows: DataFrame | StagedWrite,
        batch: MicroBatch | None = None,
        **conditions: Column,
    ) -> dict[str, int]:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        version = self._latest()
        new_folders, counts = self._write(rows, conditions)
        self._publish(version, new_folders, batch)
        return counts

    def append(
        self,
        rows: DataFrame | StagedWrite,
        batch: MicroBatch | None = None,
        **conditions: Column,
    ) -> dict[str, int]:
        version = self._latest()
        new_folders, counts = self._write(rows, conditions)
        self._publish(version, version.folders + new_folders, batch)
        return counts

    def replace_partitions(
        self, rows: DataFrame | StagedWrite, also: Iterable[tuple] = ()
    ) -> list[PartitionChange]:
        """Overwrite the partitions present in `rows` or listed in `also`. No other partition is rewritten."""
        version = self._latest()
        new_folders, _ = self._write(rows, {})
        added_counts = self._partition_sizes(self._scan(new_folders))
        partitions = sorted({*added_counts, *also})
        removed_counts = self._partition_sizes(
            self._scan(version.folders).where(self._in_partitions(partitions))
        )
        replaced_keys = [
            [str(value) for value in partition] for partition in sorted(removed_counts)
        ]
        existing_folders = [
            replace(
                folder,
                replaced=folder.replaced
                + [key for key in replaced_keys if key not in folder.replaced],
            )
            for folder in version.folders
        ]
        self._publish(version, existing_folders + new_folders, None)
        return [
            PartitionChange(key, removed_counts.get(key, 0), added_counts.get(key, 0))
            for key in partitions
        ]

    def _write(
        self, rows: DataFrame | StagedWrite, conditions: dict[str, Column]
    ) -> tuple[list[_WriteFolder], dict[str, int]]:
        staged = (
            rows if isinstance(rows, StagedWrite) else self.draft(rows, **conditions)
        )
        return (
            [_WriteFolder(staged.name, staged.counts["rows"])]
            if staged.counts["rows"]
            else []
        ), staged.counts

    def _publish(
        self,
        base_version: _TableVersion,
        folders: list[_WriteFolder],
        batch: MicroBatch | None,
    ) -> None:
        last_batches = base_version.last_batches
        if batch is not None:
            if batch.number <= last_batches.get(batch.stream, -1):
                return
            last_batches = {**last_batches, batch.stream: batch.number}
        version = _TableVersion(base_version.number + 1, folders, last_batches)
        self._version_file(version.number).create(json.dumps(asdict(version)))
        self._known = version

    def _version_file(self, version_number: int) -> SharedPath:
        return SharedPath(
            self.spark, f"{self.path}/versions/{version_number:010d}.json"
        )

    def _latest(self) -> _TableVersion:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version_number, step = self._known.number, 1
        while step:
            if self._version_file(version_number + step).exists():
                version_number = version_number + step
                step = step * 2
            else:
                step //= 2
        if version_number != self._known.number:
            metadata = json.loads(self._version_file(version_number).read_text())
            self._known = _TableVersion(
                version_number,
                [_WriteFolder(**entry) for entry in metadata["folders"]],
                metadata["last_batches"],
            )
        return self._known

    def _scan(self, folders: list[_WriteFolder]) -> DataFrame:
        """Read `folders`, excluding superseded partitions. Those with the same partition filter share one scan."""
        paths_by_filter = defaultdict(list)
        for folder in folders:
            paths_by_filter[folder.is_seed, tuple(map(tuple, folder.replaced))].append(
                folder.path
            )
        scans = []
        for (is_seed, replaced_keys), paths in paths_by_filter.items():
            df = self._scan_seed(*paths) if is_seed else self._scan_writes(paths)
            scans.append(
                df.where(~self._in_partitions(replaced_keys)).selectExpr(
                    *map(quoted, self.schema.names)
                )
            )
        return (
            union_all(scans)
            if scans
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def _scan_writes(self, folder_names: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(
            *(escape_glob(f"{self.path}/data/{name}") for name in folder_names)
        )

    def _scan_seed(self, path: str) -> DataFrame:
        """Read the seed data. Columns appended to the schema after it was written are filled with nulls."""
        seed_df = self.spark.read.parquet(escape_glob(path))
        new_columns = [
            column
            for column in self.schema[len(seed_df.columns) :]
            if column.name not in seed_df.columns
        ]
        return seed_df.withColumns(
            {column.name: F.lit(None).cast(column.dataType) for column in new_columns}
        )

    def _in_partitions(self, partitions: Iterable[Sequence]) -> Column:
        return any_of(
            all_of(
                F.col(name) == value for name, value in zip(self.partition_by, values)
            )
            for values in partitions
        )

    def _partition_sizes(self, rows: DataFrame) -> dict[tuple, int]:
        return {
            tuple(row[:-1]): row[-1]
            for row in rows.groupBy(*self.partition_by).count().collect()
        }
