"""The standard pipeline run: eight tasks in three phases, from raw file ingestion to parcel links and points."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType

from platbook.jobs import geocode, history, ingest, publish
from platbook.jobs.report import Report, log
from platbook.schemas import BOOLEAN, TEXT, LONG, build_schema
from platbook.sources.external import TableStore
from platbook.sources.frames import create_local_dataframe
from platbook.sources.inbox import Inbox
from platbook.sources.scratch import scratch_scope
from platbook.sources.warehouse import Warehouse
from platbook.transforms.geocoding import Resolver, build_range_resolver


@dataclass(frozen=True)
class Run:
    """Shared task resources and settings. Without a `resolver`, cache misses are geocoded from the street ranges.

    Parcels are read from `parcel_table` in `source`, or from the warehouse inputs if no source is set.
    """

    warehouse: Warehouse
    inbox: Inbox
    city: str
    strict: bool = False
    resolver: Resolver | None = None
    geocode_batch_rows: int = geocode.BATCH_ROWS
    source: TableStore | None = None
    parcel_table: str = "parcels"


@dataclass(frozen=True)
class Task:
    """A pipeline step that writes `table` in the warehouse. Its name and description come from `perform`."""

    phase: int
    table: str
    perform: Callable[[Run], Report]

    @property
    def name(self) -> str:
        return self.perform.__name__

    @property
    def description(self) -> str:
        return self.perform.__doc__ or ""


def sales_ingest(run: Run) -> Report:
    """Append the sale deliveries whose period isn't loaded yet."""
    return ingest.load_sales(run.warehouse, run.inbox)


def snapshot_ingest(run: Run) -> Report:
    """Rebuild the snapshot table from the address deliveries."""
    return ingest.load_snapshots(run.warehouse, run.inbox, run.strict)


def state_history(run: Run) -> Report:
    """Compress the snapshots to runs of unchanged state."""
    return history.rebuild_states(run.warehouse)


def unique_addresses(run: Run) -> Report:
    """Collapse the snapshots to one row per address."""
    return history.rebuild_addresses(run.warehouse)


def geocode_incremental(run: Run) -> Report:
    """Geocode the addresses that have no result yet."""
    resolver = run.resolver or build_range_resolver(
        run.warehouse.inputs.read("street_ranges")
    )
    return geocode.geocode_pending(
        run.warehouse, run.warehouse.addresses.read(), resolver, run.geocode_batch_rows
    )


def geocode_recovery(run: Run) -> Report:
    """Redo unresolved addresses from the cache."""
    return geocode.recover_unresolved(run.warehouse, run.warehouse.addresses.read())


def parcel_link(run: Run) -> Report:
    """Link the city's addresses to parcels."""
    parcels = (run.source or run.warehouse.inputs).read(run.parcel_table)
    return publish.rebuild_links(
        run.warehouse, run.warehouse.addresses.read(), parcels, run.city
    )


def point_backfill(run: Run) -> Report:
    """Add points to the geocodes that lack one."""
    return geocode.backfill_points(run.warehouse)


TASKS = (
    Task(1, "property_sales", sales_ingest),
    Task(1, "address_snapshots", snapshot_ingest),
    Task(1, "address_states", state_history),
    Task(1, "addresses", unique_addresses),
    Task(2, "geocodes", geocode_incremental),
    Task(2, "geocodes", geocode_recovery),
    Task(2, "parcel_links", parcel_link),
    Task(3, "geocodes", point_backfill),
)


class TaskResult(NamedTuple):
    task_name: str
    run_order: int
    phase: int
    rows_inserted: int
    table_rows: int | None
    success: bool
    error: str | None


TASK_RESULT_SCHEMA = build_schema(
    task_name=TEXT,
    run_order=IntegerType(),
    phase=IntegerType(),
    rows_inserted=LONG,
    table_rows=LONG,
    success=BOOLEAN,
    error=TEXT,
)


@dataclass(frozen=True)
class Outcome:
    results: list[TaskResult]

    @property
    def success(self) -> bool:
        return all(result.success for result in self.results)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(spark, self.results, TASK_RESULT_SCHEMA)


def select_tasks(name: str | None = None, phase: int | None = None) -> list[Task]:
    """Return the tasks that match the optional `name` and `phase` filters."""
    selected = [
        task
        for task in TASKS
        if name in (None, task.name) and phase in (None, task.phase)
    ]
    if not selected:
        raise ValueError(f"No task has name={name} and phase={phase}.")
    return selected


def run_tasks(
    run: Run, tasks: Sequence[Task] = TASKS, count_tables: bool = False
) -> Outcome:
    """Run tasks in order. A failed task leaves its table unchanged, so later tasks still run.

    With `count_tables`, each result includes the row count of the target table right after the task.
    """
    results = []
    for run_order, task in enumerate(tasks, start=1):
        try:
            with scratch_scope(run.warehouse.spark):
                rows_inserted, error = task.perform(run).rows, None
        except Exception as exc:
            log.exception("Task %s failed", task.name)
            rows_inserted, error = 0, f"{type(exc).__name__}: {exc}"
        table_rows = (
            run.warehouse.table(task.table).read().count() if count_tables else None
        )
        results.append(
            TaskResult(
                task.name,
                run_order,
                task.phase,
                rows_inserted,
                table_rows,
                error is None,
                error,
            )
        )
    if failed_tasks := [result.task_name for result in results if not result.success]:
        log.error("The run failed in: %s", ", ".join(failed_tasks))
    return Outcome(results)
