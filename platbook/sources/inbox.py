"""Landing zones for incoming deliveries, backed by files or by tables of raw lines."""

from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from platbook.schemas import SALE_FIELDS, SNAPSHOT_FIELDS
from platbook.sources import delimited, fixed_width, manifest
from platbook.sources.folder import DataFolder
from platbook.sources.lines import read_lines
from platbook.sources.manifest import ADDRESS_FEED, SALE_FEED, Delivery, Period


class Inbox(Protocol):
    def deliveries(self, feed: str, skipped: Container[Period] = ()) -> list[Delivery]:
        """Return manifest entries for the 'address' or 'sale' feed. Headers may be omitted for `skipped` periods."""

    def address_text(self) -> DataFrame:
        """Return the lines of all address deliveries, parsed into string columns."""

    def sale_text(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the records of the given sale deliveries, parsed into string columns."""


@dataclass(frozen=True)
class TableInbox:
    """Reads the tables deliveries, field_references, snapshot_lines and sale_csv_records."""

    data: DataFolder

    def deliveries(self, feed: str, skipped: Container[Period] = ()) -> list[Delivery]:
        manifest_df = self.data.read("deliveries")
        specs_df = self.data.read("field_references")
        return manifest.deliveries_from_tables(manifest_df, specs_df, feed)

    def address_text(self) -> DataFrame:
        lines_df = self.data.read("snapshot_lines")
        return fixed_width.parse_fixed_width(
            lines_df, self.deliveries(ADDRESS_FEED), SNAPSHOT_FIELDS.names
        )

    def sale_text(self, deliveries: Sequence[Delivery]) -> DataFrame:
        return delimited.split_records(
            self.data.read("sale_csv_records"), deliveries, SALE_FIELDS.names
        )


@dataclass(frozen=True)
class FileInbox:
    """Reads files under `root`. `manifest_dir` contains address.csv, sale.csv and the JSON specs they reference."""

    spark: SparkSession
    root: str
    manifest_dir: str

    def deliveries(self, feed: str, skipped: Container[Period] = ()) -> list[Delivery]:
        all_deliveries = manifest.deliveries_from_csv(
            self.spark, f"{self.manifest_dir}/{feed}.csv", self.manifest_dir
        )
        if feed != SALE_FEED:
            return all_deliveries
        selected_deliveries = [
            delivery for delivery in all_deliveries if delivery.period not in skipped
        ]
        with_headers = iter(
            delimited.with_file_headers(self.spark, self.root, selected_deliveries)
        )
        return [
            delivery if delivery.period in skipped else next(with_headers)
            for delivery in all_deliveries
        ]

    def address_text(self) -> DataFrame:
        deliveries = self.deliveries(ADDRESS_FEED)
        lines_df = read_lines(self.spark, self.root, deliveries)
        return _with_part_file_path(
            fixed_width.parse_fixed_width(lines_df, deliveries, SNAPSHOT_FIELDS.names)
        )

    def sale_text(self, deliveries: Sequence[Delivery]) -> DataFrame:
        records_df = delimited.read_records(self.spark, self.root, deliveries)
        return _with_part_file_path(
            delimited.split_records(records_df, deliveries, SALE_FIELDS.names)
        )


def _with_part_file_path(df: DataFrame) -> DataFrame:
    """Set file_path to each row's source file, so that invalid values can be traced by file and line number."""
    return df.withColumn("file_path", df["source_file"]).drop("source_file")
