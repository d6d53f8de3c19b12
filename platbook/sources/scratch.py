"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from platbook.sources.filesystem import TemporaryFolder, escape_glob
from platbook.sources.frames import write_with_counts

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spark uses file size to size tasks and choose broadcast joins. Intermediate data is so repetitive that
# dictionary encoding would make it look dozens of times smaller than it is, so use compression only.
_PARQUET_OPTIONS = {"compression": "snappy", "parquet.enable.dictionary": "false"}

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@cache
def _get_local_fallback_dir() -> str:
    return tempfile.mkdtemp(prefix="platbook-")


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return _get_local_fallback_dir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `spark.checkpoint.dir`, deleted when the application or `scratch_scope` exits."""
    folder = _scoped_folder.get()
    if folder is None:
        scratch_root = _get_scratch_root(spark)
        if scratch_root not in _application_folders:
            _application_folders[scratch_root] = TemporaryFolder(spark, scratch_root)
        folder = _application_folders[scratch_root]
    return f"{folder.path}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch data on exit. DataFrames created in the block must not be used afterward."""
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def materialize_with_count(
    df: DataFrame, condition: Column | None = None, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows (or those matching `condition`) in the same pass."""
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    conditions = {} if condition is None else {"matching": condition}
    counts = write_with_counts(
        df, path, conditions, partition_by=partition_by, **_PARQUET_OPTIONS
    )
    return spark.read.schema(df.schema).parquet(escape_glob(path)), counts.get(
        "matching", counts["rows"]
    )


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Checkpoint `df` to Parquet, truncating its lineage. Downstream steps get column pruning and size statistics."""
    return materialize_with_count(df, partition_by=partition_by)[0]
