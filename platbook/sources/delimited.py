"""Read CSV files, resolving columns by header name and renaming them with the delivery's mapping.

Files are first split into complete records, then parsed into fields in the same way as records from a landing table.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platbook.schemas import PERIOD, TEXT, build_schema
from platbook.sources.frames import quoted
from platbook.sources.lines import read_first_lines, read_lines
from platbook.sources.manifest import Delivery, parse_header, with_delivery_metadata
from platbook.sources.scratch import materialize_with_count

# Quotes inside a quoted field are escaped by doubling. Spark's default would treat backslashes as escapes.
_CSV_OPTIONS = {"escape": '"'}

# Match a line that opens a quoted field without closing it, and one that closes a field opened on an earlier line.
_OPENING_QUOTE_PATTERN = r'(?:^|,)"(?:[^"]++|"")*+\z'
_CLOSING_QUOTE_PATTERN = r'^(?:[^"]++|"")*+"(?:,|\r?\z)'


def with_cells(records_df: DataFrame, deliveries: Sequence[Delivery]) -> DataFrame:
    """Replace `record_text` with a parsed `cells` array sized to the widest delivery. Empty records are dropped."""
    max_columns = max([1, *(len(delivery.header) for delivery in deliveries)])
    csv_schema = build_schema(**{f"cell_{index}": TEXT for index in range(max_columns)})
    parsed_df = records_df.where(F.col("record_text") != "").withColumn(
        "cells", F.from_csv("record_text", csv_schema.simpleString(), _CSV_OPTIONS)
    )
    return parsed_df.withColumn(
        "cells", F.array(*(f"cells.{name}" for name in csv_schema.names))
    ).drop("record_text")


def split_records(
    records_df: DataFrame, deliveries: Sequence[Delivery], fields: Sequence[str]
) -> DataFrame:
    """Parse a batch or stream of complete CSV records into the named fields, and add the delivery's period.

    Fields are untrimmed strings. They are null if empty, missing, or excluded from the mapping's output columns.
    Empty records and records from files not in `deliveries` are dropped.
    """
    field_indices = [_get_field_indices(delivery, fields) for delivery in deliveries]
    enriched_df = with_delivery_metadata(
        with_cells(records_df, deliveries), deliveries, positions=field_indices
    )
    field_exprs = [
        f"get(cells, positions[{index}]) AS {quoted(name)}"
        for index, name in enumerate(fields)
    ]
    return enriched_df.selectExpr(
        *map(quoted, records_df.drop("record_text").columns), *field_exprs, *PERIOD
    )


def _get_field_indices(delivery: Delivery, fields: Sequence[str]) -> list[int]:
    if errors := delivery.faults(fields):
        raise ValueError(f"{delivery.file_path} cannot be read: {'; '.join(errors)}")
    output_columns = delivery.output_columns(fields)
    return [
        (
            delivery.header.index(delivery.header_of(name))
            if name in output_columns
            else -1
        )
        for name in fields
    ]


def with_file_headers(
    spark: SparkSession, root: str, deliveries: Sequence[Delivery]
) -> list[Delivery]:
    """Populate each delivery's header from its files under `root`, flagging mismatches between part files."""
    headers_df = (
        read_first_lines(spark, root, deliveries)
        .groupBy("file_path")
        .agg(F.min("line_text"), F.max("line_text"))
    )
    headers_by_path = {
        file_path: {
            "header": parse_header(min_header),
            "parts_differ": min_header != max_header,
        }
        for file_path, min_header, max_header in headers_df.collect()
    }
    return [
        replace(delivery, **headers_by_path.get(delivery.file_path, {}))
        for delivery in deliveries
    ]


def read_records(
    spark: SparkSession, root: str, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Read complete records from CSV files under `root`. `record_id` is a record's first line in `source_file`.

    Files are read as lines, so large files remain splittable even if their fields contain line breaks. Only the
    lines of multiline records are grouped and reassembled, and their line breaks are preserved exactly.
    """
    lines_df = read_lines(spark, root, deliveries, separator="\n")
    line_keys = ["source_file", "line_id"]
    record_keys = ["file_path", "source_file", "record_id"]
    multiline_df, multiline_count = materialize_with_count(
        _find_multiline_record_lines(lines_df)
    )
    single_line_df = (
        lines_df.join(multiline_df, line_keys, "left_anti")
        if multiline_count
        else lines_df
    )
    records_df = single_line_df.withColumnsRenamed(
        {"line_id": "record_id", "line_text": "record_text"}
    )
    if multiline_count:
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_id", "line_text")))[
            "line_text"
        ]
        reassembled_df = (
            lines_df.join(multiline_df, line_keys)
            .groupBy(*record_keys)
            .agg(F.array_join(sorted_lines, "\n").alias("record_text"))
        )
        records_df = records_df.unionByName(reassembled_df)
    return records_df.where(F.col("record_id") > 1).withColumn(
        "record_text", F.regexp_replace("record_text", r"\r\z", "")
    )


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Return (source_file, record_id, line_id) for every line of a multiline record.

    Only a line with an odd number of quotes can open or close a quoted field. Most match just one of the two
    patterns and set the quote state regardless of earlier lines; lines that match both toggle it. An unbalanced
    quote therefore corrupts only its own record.
    """
    text = F.col("line_text")
    opens_quote = F.col("opens")
    closes_quote = F.col("closes")
    odd_quotes_df = lines_df.where(F.regexp_count(text, F.lit('"')) % 2 == 1).select(
        "source_file",
        "line_id",
        text.rlike(_OPENING_QUOTE_PATTERN).alias("opens"),
        text.rlike(_CLOSING_QUOTE_PATTERN).alias("closes"),
    )
    file_window = Window.partitionBy("source_file").orderBy("line_id")
    toggle_count = F.count_if(opens_quote & closes_quote).over(file_window)
    parity_offset = F.last(
        F.when(opens_quote != closes_quote, opens_quote.cast("int") + F.col("flips")),
        ignorenulls=True,
    ).over(file_window)
    states_df = odd_quotes_df.withColumn("flips", toggle_count).withColumn(
        "inside", (F.coalesce(parity_offset, F.lit(0)) + F.col("flips")) % 2
    )
    transitions_df = states_df.withColumn(
        "was_inside", F.lag("inside", default=0).over(file_window)
    ).where("inside != was_inside")
    spans_df = transitions_df.withColumn(
        "last", F.lead("line_id").over(file_window)
    ).where("inside = 1")
    line_ids = F.explode(F.sequence("record_id", "last")).alias("line_id")
    return spans_df.withColumnRenamed("line_id", "record_id").select(
        "source_file", "record_id", line_ids
    )
