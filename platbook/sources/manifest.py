"""The delivery manifest, which records the path, period and layout of each delivered file.

The manifest is the source of truth for a file's period, because file names and contents are unreliable.
"""

import csv
import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from platbook.schemas import DATE, PERIOD, SALE_FIELDS, TEXT, build_schema
from platbook.sources.filesystem import SharedPath, escape_glob
from platbook.sources.frames import create_local_dataframe

ADDRESS_FEED = "address"
SALE_FEED = "sale"

Period = tuple[date, date]


@dataclass(frozen=True)
class Delivery:
    """A delivered file or directory of part files.

    `spec` contains 'widths' for fixed-width files, or 'renames' and optional 'out_cols' for CSV files.
    """

    file_path: str
    start_date: date
    end_date: date
    spec: dict
    header: tuple[str, ...] = ()
    parts_differ: bool = False

    @property
    def period(self) -> Period:
        return self.start_date, self.end_date

    @property
    def missing_headers(self) -> list[str]:
        """The CSV headers required by the column mapping but missing from the file."""
        return [name for name in self.spec["renames"] if name not in self.header]

    def header_of(self, column: str) -> str | None:
        """Return the source header mapped to `column`, taking the first in sort order if there are several."""
        return min(
            (
                source
                for source, target in self.spec["renames"].items()
                if target == column
            ),
            default=None,
        )

    def output_columns(self, fields: Sequence[str]) -> list[str]:
        """Return the columns that a load populates, defaulting to all table columns."""
        return self.spec.get("out_cols", [*fields, *PERIOD])

    def faults(self, fields: Sequence[str] = SALE_FIELDS.names) -> list[str]:
        """Return the validation errors that prevent loading this CSV delivery into a table with these fields."""
        required_columns = [
            name for name in self.output_columns(fields) if name not in PERIOD
        ]
        violations = {
            "it lacks the columns": self.missing_headers,
            "its mapping has unknown output columns": [
                name for name in required_columns if name not in fields
            ],
            "its mapping has no header for": [
                name
                for name in required_columns
                if name in fields and not self.header_of(name)
            ],
        }
        errors = [f"{reason} {names}" for reason, names in violations.items() if names]
        return ["its parts have different headers"] if self.parts_differ else errors


def _collect_manifest(manifest_df: DataFrame) -> list[Row]:
    """Collect the manifest, sorted by period. It stays small because it has one entry per period, not per file."""
    return sorted(
        manifest_df.collect(), key=lambda entry: (entry.start_date, entry.end_date)
    )


def parse_header(line: str | None) -> tuple[str, ...]:
    return tuple(next(csv.reader([line or ""])))


def deliveries_from_tables(
    manifest_df: DataFrame, specs_df: DataFrame, feed: str
) -> list[Delivery]:
    """Load a feed's deliveries from a manifest table and a table of JSON specs."""
    entries = _collect_manifest(
        manifest_df.where(F.col("feed") == feed).join(
            specs_df, "field_reference", "left"
        )
    )
    if unknown_refs := {
        entry.field_reference for entry in entries if entry.spec_json is None
    }:
        raise ValueError(
            f"The manifest names unknown field references: {sorted(unknown_refs)}"
        )
    return [
        Delivery(
            e.file_path,
            e.start_date,
            e.end_date,
            json.loads(e.spec_json),
            parse_header(e.header_line),
        )
        for e in entries
    ]


def deliveries_from_csv(
    spark: SparkSession, manifest_path: str, spec_dir: str
) -> list[Delivery]:
    """Load deliveries from a CSV with start_date, end_date, field_reference (a JSON file in `spec_dir`) and path."""

    @cache
    def load_spec(name: str) -> dict:
        return json.loads(SharedPath(spark, f"{spec_dir}/{name}").read_text())

    return [
        Delivery(
            e.path,
            date.fromisoformat(e.start_date),
            date.fromisoformat(e.end_date),
            load_spec(e.field_reference),
        )
        for e in _collect_manifest(
            spark.read.csv(escape_glob(manifest_path), header=True)
        )
    ]


def with_delivery_metadata(
    df: DataFrame, deliveries: Sequence[Delivery], **array_columns: list[list[int]]
) -> DataFrame:
    """Filter to rows whose file_path matches a delivery, and add that delivery's period columns.

    Each keyword argument adds an array column from one list of integers per delivery. Readers use these to handle
    any number of layouts in a single scan. Spark knows the manifest's size and broadcasts it if it is small.
    """
    schema = build_schema(
        file_path=TEXT,
        start_date=DATE,
        end_date=DATE,
        **dict.fromkeys(array_columns, ArrayType(IntegerType())),
    )
    entries = [
        (delivery.file_path, *delivery.period, *arrays)
        for delivery, *arrays in zip(deliveries, *array_columns.values())
    ]
    filtered_df = df.where(
        F.col("file_path").isin([delivery.file_path for delivery in deliveries])
    )
    return filtered_df.join(
        create_local_dataframe(df.sparkSession, entries, schema), "file_path"
    )
