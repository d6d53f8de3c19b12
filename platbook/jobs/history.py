"""Jobs that maintain the tables derived from the address snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.jobs.ingest import merge_snapshots
from platbook.jobs.report import Report, report
from platbook.operators.history import update_runs
from platbook.sources.inbox import Inbox
from platbook.sources.table import PartitionChange
from platbook.sources.warehouse import Warehouse
from platbook.transforms import addresses, estimates


def rebuild_addresses(warehouse: Warehouse) -> Report:
    df = addresses.unique_addresses(warehouse.address_snapshots.read())
    return report("Addresses inserted", warehouse.addresses.replace(df)["rows"])


def rebuild_states(warehouse: Warehouse) -> Report:
    df = addresses.state_history(warehouse.address_snapshots.read())
    return report("State runs inserted", warehouse.address_states.replace(df)["rows"])


def upsert_addresses(warehouse: Warehouse, incoming: DataFrame) -> Report:
    """Upsert incoming snapshot rows into the address table without reading the stored snapshots."""
    table = warehouse.addresses
    existing = table.read()
    merged = addresses.with_change_type(
        addresses.upsert_addresses(existing, incoming), existing
    )
    counts = table.replace(
        merged,
        **{
            change_type: F.col("change_type") == change_type
            for change_type in ("inserted", "updated")
        }
    )
    return report("Addresses inserted", counts["inserted"], updated=counts["updated"])


def merge_states(warehouse: Warehouse, inbox: Inbox) -> Report:
    """Merge address deliveries into the snapshot table, then incrementally update the state history.

    A new in-order quarter only extends existing state runs and reads no historical snapshots. A reissued quarter
    recomputes the runs that cover it, and a late-arriving one only the runs it conflicts with. An empty history
    is first rebuilt from the loaded quarters. If the job is interrupted between commits, rerun it.
    """
    if warehouse.address_states.is_empty():
        rebuild_states(warehouse)
    merge_report = merge_snapshots(warehouse, inbox)
    return report(
        "State runs after the merge",
        update_states(warehouse, merge_report.details["periods"]),
        snapshots=merge_report,
    )


def update_states(warehouse: Warehouse, changes: Sequence[PartitionChange]) -> int:
    """Apply changed snapshot partitions to the state history and return the total number of state runs."""
    snapshots = warehouse.address_snapshots.read()
    table = warehouse.address_states
    is_changed = F.col("start_date").isin([change.partition[0] for change in changes])
    reissued_quarters = [
        change.partition[0] for change in changes if change.rows_removed
    ]
    incoming = snapshots.where(is_changed)
    unchanged = snapshots.where(~is_changed)
    runs = update_runs(
        table.read(),
        incoming,
        unchanged,
        addresses.STATE_TRACKING,
        reissued_quarters,
        whole_periods=len(changes),
    )
    return table.replace(runs)["rows"]


def extend_vacancy_sketches(warehouse: Warehouse, snapshots: DataFrame) -> Report:
    """Upsert vacancy sketches from complete quarters of snapshot rows, leaving other quarters unchanged."""
    table = warehouse.vacancy_sketches
    unchanged = table.read().join(
        snapshots.select("start_date").distinct(), "start_date", "left_anti"
    )
    sketches = unchanged.unionByName(estimates.vacancy_sketches(snapshots))
    return report("Vacancy sketches stored", table.replace(sketches)["rows"])
