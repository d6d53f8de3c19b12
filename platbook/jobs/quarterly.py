"""Quarterly incremental update: load pending deliveries into the archive while preserving earlier quarters."""

from platbook.jobs import history, ingest, publish, tasks
from platbook.jobs.report import Report, log
from platbook.jobs.tasks import Run
from platbook.sources.scratch import scratch_scope


def update_archive(context: Run) -> dict[str, Report]:
    """Update every table, publish the address master last, and return a report for each step.

    The update stops at the first failure, leaving the previously published table in place. Every step is
    idempotent, so an interrupted update can simply be rerun.
    """
    warehouse = context.warehouse
    inbox = context.inbox
    steps = {
        "reloaded_sales": lambda: ingest.reload_sales(warehouse, inbox),
        "property_sales": lambda: tasks.sales_ingest(context),
        "address_states": lambda: history.merge_states(warehouse, inbox),
        "addresses": lambda: tasks.unique_addresses(context),
        "geocodes": lambda: tasks.geocode_incremental(context),
        "parcel_links": lambda: tasks.parcel_link(context),
        "address_master": lambda: publish.publish_addresses(warehouse),
    }
    reports = {}
    for name, step in steps.items():
        with scratch_scope(warehouse.spark):
            reports[name] = step()
    reports["address_snapshots"] = reports["address_states"].details["snapshots"]
    log.info(
        "Rows written: %s",
        {name: step_report.rows for name, step_report in reports.items()},
    )
    return reports
