"""Validate and cast raw delivery data, and decide whether to load each delivery."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from platbook.operators.incremental import get_pending_rows
from platbook.operators.validation import SchemaValidation
from platbook.schemas import (
    DATE,
    KEY,
    PERIOD,
    SALE_FIELDS,
    SNAPSHOT_FIELDS,
    TEXT,
    LONG,
    build_schema,
)
from platbook.sources.delimited import with_cells
from platbook.sources.frames import create_local_dataframe
from platbook.sources.manifest import Delivery, Period

LOAD, SKIP, REFUSE = "load", "skip", "refuse"


def validate_snapshots(raw_df: DataFrame) -> SchemaValidation:
    """Validate the fields parsed from address lines. Any invalid value quarantines the whole line."""
    return SchemaValidation(raw_df, SNAPSHOT_FIELDS)


def get_snapshot_violations(validation: SchemaValidation) -> DataFrame:
    return validation.violations("line_id", "file_path", "line_text")


def validate_sales(raw_df: DataFrame) -> SchemaValidation:
    """Validate the fields of sale records. Invalid values are replaced with null and the sale is kept."""
    return SchemaValidation(raw_df, SALE_FIELDS)


def get_sale_violations(validation: SchemaValidation) -> DataFrame:
    return validation.violations("record_id", "file_path")


def count_rows_per_period(df: DataFrame) -> dict[Period, int]:
    """Return the row count of each loaded period, with one entry per delivery ever loaded."""
    return {
        (start, end): count
        for start, end, count in df.groupBy(*PERIOD).count().collect()
    }


def load_action(delivery: Delivery, loaded_periods: Mapping[Period, int]) -> str:
    """Return SKIP if a sale file's exact period is loaded, REFUSE if it does not match its mapping, else LOAD."""
    if delivery.period in loaded_periods:
        return SKIP
    return REFUSE if delivery.faults() else LOAD


def sales_load_plan(
    deliveries: Sequence[Delivery], records: DataFrame, sales: DataFrame
) -> DataFrame:
    """Report the action a load would take for each sale delivery, with the counts that explain it."""
    loaded_periods = count_rows_per_period(sales)

    def build_plan_row(delivery: Delivery) -> tuple:
        overlapping = {
            (start, end)
            for start, end in loaded_periods
            if start <= delivery.end_date and end >= delivery.start_date
        }
        return (
            delivery.file_path,
            *delivery.period,
            loaded_periods.get(delivery.period, 0),
            len(overlapping - {delivery.period}),
            len(delivery.missing_headers),
            load_action(delivery, loaded_periods),
        )

    action_schema = build_schema(
        loaded_rows=LONG,
        overlapping_periods=LONG,
        missing_columns=LONG,
        load_action=TEXT,
    )
    schema = build_schema(
        build_schema(file_path=TEXT, start_date=DATE, end_date=DATE), action_schema
    )
    record_counts = (
        records.where(F.col("record_text") != "")
        .groupBy("file_path")
        .agg(F.count("*").alias("records"))
    )
    plan = create_local_dataframe(
        records.sparkSession, map(build_plan_row, deliveries), schema
    ).join(record_counts, "file_path", "left")
    return plan.fillna(0, ["records"]).select(
        "file_path", *PERIOD, "records", *action_schema.names
    )


def sales_mapping_check(
    deliveries: Sequence[Delivery], records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report, per sale delivery, how a load would map each of the table's `columns` and each file header."""

    def generate_mapping_rows(delivery: Delivery) -> Iterator[tuple]:
        output_columns = delivery.output_columns(columns)
        positions = {
            header: position for position, header in enumerate(delivery.header, start=1)
        }
        source_headers = {
            column: delivery.header_of(column) for column in [*output_columns, *columns]
        }
        for column, header in source_headers.items():
            statuses = {
                "unknown": column not in columns,
                "omitted": column not in output_columns,
                "stamped": column in PERIOD,
                "mapped": header in positions,
                "missing": True,
            }
            yield delivery.file_path, column, header, next(
                filter(statuses.get, statuses)
            ), positions.get(header)
        for header in positions.keys() - source_headers.values():
            yield delivery.file_path, None, header, "dropped", positions[header]

    schema = build_schema(
        file_path=TEXT,
        column_name=TEXT,
        header_name=TEXT,
        status=TEXT,
        header_position=IntegerType(),
    )
    report = create_local_dataframe(
        records.sparkSession,
        (row for delivery in deliveries for row in generate_mapping_rows(delivery)),
        schema,
    )
    cells = with_cells(records, deliveries).select(
        "file_path", F.posexplode("cells").alias("index", "cell")
    )
    by_position = cells.groupBy(
        "file_path", (F.col("index") + 1).alias("header_position")
    )
    non_empty_counts = by_position.agg(
        F.count_if(F.col("cell") != "").alias("filled_records")
    )
    joined = report.join(
        non_empty_counts, ["file_path", "header_position"], "left"
    ).fillna(0, "filled_records")
    return joined.select(*schema.names, "filled_records")


def pending_snapshot_rows(incoming: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the first incoming line for each key and quarter not yet in the stored snapshots."""
    pending = get_pending_rows(
        incoming, snapshots, [KEY, "start_date"], first_by=["line_id"]
    )
    return pending.select(
        KEY,
        *PERIOD,
        "line_id",
        "street_num",
        "street_name",
        "zip_code",
        "address_vacancy_indicator"
    )
