"""Jobs that ingest deliveries into the sales and snapshot tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.jobs.report import Report, log, report
from platbook.operators.validation import SchemaError, extract_violations
from platbook.sources.fixed_width import LINE_SCHEMA
from platbook.sources.inbox import Inbox
from platbook.sources.manifest import SALE_FEED, Delivery
from platbook.sources.table import StagedWrite, Table
from platbook.sources.warehouse import Warehouse
from platbook.transforms import deliveries
from platbook.transforms.deliveries import LOAD, REFUSE, SKIP


def load_sales(warehouse: Warehouse, inbox: Inbox) -> Report:
    """Append sale deliveries for periods that are not yet loaded, in a single commit."""
    sales = warehouse.property_sales
    loaded_periods = deliveries.count_rows_per_period(sales.read())
    plan = {LOAD: [], SKIP: [], REFUSE: []}
    for delivery in inbox.deliveries(SALE_FEED, skipped=loaded_periods):
        plan[deliveries.load_action(delivery, loaded_periods)].append(delivery)
    staged, violation_count = _read_sales(warehouse, inbox, plan[LOAD])
    return report(
        "Sales inserted",
        sales.append(staged)["rows"],
        unfit_values=violation_count,
        skipped=[delivery.file_path for delivery in plan[SKIP]],
        refused=_reject_deliveries(plan[REFUSE]),
    )


def reload_sales(warehouse: Warehouse, inbox: Inbox) -> Report:
    """Overwrite the partitions of loaded periods that were redelivered, even if the new file has no records."""
    sales = warehouse.property_sales
    loaded_periods = deliveries.count_rows_per_period(sales.read())
    redeliveries = [
        delivery
        for delivery in inbox.deliveries(SALE_FEED)
        if delivery.period in loaded_periods
    ]
    valid_deliveries = [delivery for delivery in redeliveries if not delivery.faults()]
    staged, violation_count = _read_sales(warehouse, inbox, valid_deliveries)
    changes = sales.replace_partitions(
        staged, also=[delivery.period for delivery in valid_deliveries]
    )
    return report(
        "Sales reloaded",
        sum(change.rows_added for change in changes),
        rows_deleted=sum(change.rows_removed for change in changes),
        unfit_values=violation_count,
        refused=_reject_deliveries(
            [delivery for delivery in redeliveries if delivery.faults()]
        ),
    )


def _read_sales(
    warehouse: Warehouse, inbox: Inbox, selected_deliveries: Sequence[Delivery]
) -> tuple[StagedWrite, int]:
    """Parse the selected deliveries once and stage them. Invalid values are set to null, recorded and counted."""
    validation = deliveries.validate_sales(inbox.sale_text(selected_deliveries))
    staged = warehouse.property_sales.draft(
        validation.annotated(), notes=["record_id", "file_path", "unfit"]
    )
    table = warehouse.sale_violations
    paths = [delivery.file_path for delivery in selected_deliveries]
    is_selected = F.col("file_path").isin(paths) | F.regexp_replace(
        "file_path", "/[^/]*$", ""
    ).isin(paths)
    violations = (
        table.read()
        .where(~is_selected)
        .unionByName(extract_violations(staged.read(), "record_id", "file_path"))
    )
    return staged, table.replace(violations, found=is_selected)["found"]


def _reject_deliveries(rejected: Sequence[Delivery]) -> list[str]:
    for delivery in rejected:
        log.warning("Refused %s: %s", delivery.file_path, "; ".join(delivery.faults()))
    return [delivery.file_path for delivery in rejected]


def load_snapshots(warehouse: Warehouse, inbox: Inbox, strict: bool = False) -> Report:
    """Rebuild the snapshot table from all address deliveries. If `strict`, any invalid line fails the job."""
    staged, violation_count = _read_snapshots(warehouse, inbox, strict)
    inserted_count = warehouse.address_snapshots.replace(staged)["rows"]
    return report(
        "Snapshot rows inserted", inserted_count, unfit_values=violation_count
    )


def merge_snapshots(warehouse: Warehouse, inbox: Inbox, strict: bool = False) -> Report:
    """Add new and late-arriving quarters and overwrite reissued ones. Other partitions are not rewritten."""
    staged, violation_count = _read_snapshots(warehouse, inbox, strict)
    changes = warehouse.address_snapshots.replace_partitions(staged)
    added_count = sum(change.rows_added for change in changes)
    return report(
        "Snapshot rows merged",
        added_count,
        unfit_values=violation_count,
        periods=changes,
    )


def stage_snapshots(
    table: Table, raw_lines: DataFrame
) -> tuple[StagedWrite, DataFrame]:
    """Parse address lines once, returning a staged write of the valid rows and the violations in the rest."""
    annotated = deliveries.validate_snapshots(raw_lines).annotated()
    is_invalid = F.isnotnull("unfit")
    metadata_columns = [
        name for name in (*LINE_SCHEMA.names, "unfit") if name not in table.schema.names
    ]
    staged = table.draft(
        annotated.withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in metadata_columns}
        ),
        metadata_columns,
        is_invalid,
    )
    return staged, extract_violations(staged.read(held_back=True), *LINE_SCHEMA.names)


def _read_snapshots(
    warehouse: Warehouse, inbox: Inbox, strict: bool
) -> tuple[StagedWrite, int]:
    """Stage the valid lines and write the invalid ones to the quarantine table with their violations."""
    staged, violations = stage_snapshots(
        warehouse.address_snapshots, inbox.address_text()
    )
    quarantine = warehouse.snapshot_quarantine
    violation_count = quarantine.replace(violations)["rows"]
    if strict and violation_count:
        first = quarantine.read().orderBy("line_id", "field_name").first()
        raise SchemaError(
            f"{first.field_name} must be {first.expected_type}, found '{first.raw_value}' in {first.file_path}, "
            f"line {first.line_id}. The quarantine table lists all {violation_count} unfit values."
        )
    return staged, violation_count
