"""Read delivered text files with line numbers, regardless of file size or count."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platbook.schemas import TEXT, LONG, build_schema
from platbook.sources.filesystem import SharedPath, escape_glob
from platbook.sources.frames import create_local_dataframe
from platbook.sources.manifest import Delivery
from platbook.sources.scratch import materialize_with_count

# Broadcast the line offsets (16 bytes per split) for up to this many splits. Above that, use a shuffle join.
MAX_BROADCAST_SPLITS = 4_000_000

# Hadoop may format the same path as 'file:/a' or 'file:///a', so strip the scheme before comparing URIs.
_URI_SCHEME_PATTERN = "^[^:/]+:/+"


def read_lines(
    spark: SparkSession,
    root: str,
    deliveries: Sequence[Delivery],
    separator: str | None = None,
) -> DataFrame:
    """Read deliveries under `root` as `line_text`, its `line_id` within `source_file`, and the delivery's `file_path`.

    A delivery is an optionally compressed file or a directory of such files. Large files are split across tasks,
    so a first pass counts the lines per split. If `separator` is omitted, any standard line ending is accepted.
    """
    lines_df = _scan(spark, root, deliveries, separator).withColumn(
        "split", F.xxhash64("source_file", "split_start")
    )
    split_stats_df = lines_df.groupBy("split", "source_file", "split_start").agg(
        F.min("scan_order").alias("first"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offset = (cumulative_lines - F.col("lines") + 1 - F.col("first")).alias("shift")
    offsets_df, split_count = materialize_with_count(
        split_stats_df.select("split", offset)
    )
    joined_df = lines_df.join(
        F.broadcast(offsets_df) if split_count <= MAX_BROADCAST_SPLITS else offsets_df,
        "split",
    )
    return joined_df.select(
        F.expr("scan_order + shift AS line_id"), "file_path", "line_text", "source_file"
    )


def read_first_lines(
    spark: SparkSession, root: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read the `file_path` and first `line_text` of every non-empty file in a single job."""
    first_splits_df = _scan(spark, root, deliveries, None).where(
        F.col("split_start") == 0
    )
    return first_splits_df.groupBy("file_path", "source_file").agg(
        F.min_by("line_text", "scan_order").alias("line_text")
    )


def _scan(
    spark: SparkSession,
    root: str,
    deliveries: Sequence[Delivery],
    separator: str | None,
) -> DataFrame:
    """Read lines with file and split metadata. `scan_order` is consecutive within a split and stable across reads."""
    paths = {
        delivery.file_path: f"{root}/{delivery.file_path}" for delivery in deliveries
    }
    schema = build_schema(
        line_text=TEXT,
        scan_order=LONG,
        split_start=LONG,
        file_path=TEXT,
        source_file=TEXT,
    )
    if not paths:
        return create_local_dataframe(spark, [], schema)

    lines_df = spark.read.text(
        [escape_glob(path) for path in paths.values()], lineSep=separator
    ).select(
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "").alias("file"),
    )
    file_name = F.substring_index("file", "/", -1)
    lines_df = lines_df.withColumn(
        "folder", F.left("file", F.length("file") - F.length(file_name) - 1)
    )
    path_lookup = [
        (re.sub(_URI_SCHEME_PATTERN, "", SharedPath(spark, path).uri()), rel_path)
        for rel_path, path in paths.items()
    ]
    for join_key in ("file", "folder"):
        lines_df = lines_df.join(
            create_local_dataframe(
                spark,
                path_lookup,
                build_schema(**{join_key: TEXT, f"listed_{join_key}": TEXT}),
            ),
            join_key,
            "left",
        )

    unmatched_error = F.raise_error(
        F.concat(F.lit("The manifest has no entry for the file "), "file")
    )
    part_path = F.concat(
        "listed_folder",
        F.lit("/"),
        F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B"))),
    )
    resolved_df = lines_df.withColumn(
        "file_path", F.coalesce("listed_file", "listed_folder", unmatched_error)
    )
    return resolved_df.withColumn(
        "source_file", F.coalesce("listed_file", part_path)
    ).select(*schema.names)
