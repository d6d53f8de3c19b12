"""A directory of read-only input tables, each a Parquet file or directory named <name>.parquet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platbook.sources.filesystem import SharedPath, escape_glob

# Maximum input size per micro-batch, which bounds the work lost in a crash.
BATCH_BYTES = 64 * 2**30


def read_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame over a Parquet directory or a single Parquet file."""
    parent, _, name = escape_glob(path).rpartition("/")
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    schema = spark.read.parquet(escape_glob(path)).schema
    # The streaming file source rejects a literal path to a single file, but accepts a glob that matches it.
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit)
        .parquet(f"{parent}/{{{name}}}")
    )


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def has(self, name: str) -> bool:
        return SharedPath(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(escape_glob(self.path(name)))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        return read_stream(self.spark, self.path(name), files_per_batch)
