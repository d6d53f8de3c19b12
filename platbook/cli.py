"""Command-line interface for running pipeline tasks, predefined queries and SQL, and for exporting tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs.export import export_table
from platbook.jobs.geocode import SERVICE_BATCH_ROWS, service_resolver
from platbook.jobs.report import log
from platbook.jobs.tasks import TASKS, Run, run_tasks, select_tasks
from platbook.operators.batch_calls import CallLimits
from platbook.operators.incremental import estimate_backlog
from platbook.plans.catalog import discover_queries
from platbook.plans.common import CITY
from platbook.session import build_session
from platbook.sources.database import Database
from platbook.sources.external import CatalogSchema, TableStore
from platbook.sources.geocoders import CensusGeocoder
from platbook.sources.inbox import FileInbox, TableInbox
from platbook.sources.warehouse import Warehouse


def _list_queries(_: argparse.Namespace) -> int:
    print("Tasks")
    for task in TASKS:
        print(f"  {task.name:<28}phase {task.phase}: {task.description}")
    print("Queries")
    for name, query in discover_queries().items():
        print(f"  {name:<28}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _load_jdbc_options(options: argparse.Namespace) -> dict[str, str]:
    return (
        json.loads(Path(options.jdbc_options).read_text(encoding="utf-8"))
        if options.jdbc_options
        else {}
    )


def _store(
    spark: SparkSession, location: str | None, options: argparse.Namespace
) -> TableStore | None:
    if location is None:
        return None
    return (
        Database(spark, location, _load_jdbc_options(options))
        if location.startswith("jdbc:")
        else CatalogSchema(spark, location)
    )


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = build_session(options.master)
    return Warehouse(
        spark,
        options.data,
        options.warehouse,
        target=_store(spark, options.target, options),
    )


def _run(options: argparse.Namespace) -> int:
    warehouse = _build_warehouse(options)
    spark = warehouse.spark
    context = Run(warehouse, TableInbox(warehouse.inputs), options.city, options.strict)
    context = replace(
        context,
        source=_store(spark, options.source, options),
        parcel_table=options.parcel_table,
    )
    if options.files:
        context = replace(
            context,
            inbox=FileInbox(spark, options.files, options.manifests or options.files),
        )
    if options.geocoder_url:
        limits = CallLimits(requests_per_second=options.geocoder_rate)
        resolver = service_resolver(
            warehouse, partial(CensusGeocoder, options.geocoder_url), limits
        )
        context = replace(
            context, resolver=resolver, geocode_batch_rows=SERVICE_BATCH_ROWS
        )

    summary = run_tasks(context, select_tasks(options.task, options.phase))
    for result in summary.results:
        print(
            f"{result.task_name:<22}{result.rows_inserted:>14,}  {result.error or 'done'}"
        )
    return 0 if summary.success else 1


def _run_query(options: argparse.Namespace) -> int:
    query = discover_queries()[options.name]
    available_kwargs = {"warehouse_dir": options.warehouse, "city": options.city}
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    return _output_result(
        query(build_session(options.master), options.data, **query_kwargs),
        options.output,
    )


def _run_sql(options: argparse.Namespace) -> int:
    warehouse = _build_warehouse(options)
    warehouse.create_views()
    return _output_result(warehouse.spark.sql(options.statement), options.output)


def _show_backlog(options: argparse.Namespace) -> int:
    warehouse = _build_warehouse(options)
    print(estimate_backlog(warehouse.addresses.read(), warehouse.geocodes.read()))
    return 0


def _output_result(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()
    return 0


def _run_export(options: argparse.Namespace) -> int:
    warehouse = _build_warehouse(options)
    database = Database(warehouse.spark, options.jdbc_url, _load_jdbc_options(options))
    export_table(
        warehouse.table(options.table),
        database,
        options.into or options.table,
        options.append,
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--city", default=CITY, help="the city that the parcel roll covers"
    )
    common_parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    warehouse_parser.add_argument(
        "--target",
        help="a JDBC URL or catalog schema that holds the tasks' tables instead",
    )
    warehouse_parser.add_argument(
        "--jdbc-options",
        help="a JSON file with the user, password and other JDBC options",
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    parser = argparse.ArgumentParser(prog="platbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="describe all tasks and queries").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser(
        "run",
        parents=[common_parser, warehouse_parser],
        help="run all tasks, one phase or one task",
    )
    run_parser.set_defaults(command=_run)
    selection_group = run_parser.add_mutually_exclusive_group()
    selection_group.add_argument("--task", choices=[task.name for task in TASKS])
    selection_group.add_argument(
        "--phase", type=int, choices=sorted({task.phase for task in TASKS})
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail the snapshot load if any line is bad",
    )
    run_parser.add_argument(
        "--source", help="a JDBC URL or catalog schema that holds the parcel roll"
    )
    run_parser.add_argument(
        "--parcel-table", default="parcels", help="the name of the parcel roll"
    )
    run_parser.add_argument(
        "--files", help="read deliveries from this folder instead of the input tables"
    )
    run_parser.add_argument(
        "--manifests",
        help="folder of address.csv, sale.csv and their specs, if not that of --files",
    )
    run_parser.add_argument(
        "--geocoder-url", help="ask this batch geocoder instead of using street ranges"
    )
    run_parser.add_argument(
        "--geocoder-rate",
        type=float,
        default=200,
        help="addresses per second that it allows",
    )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser, output_parser], help="run one query"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=list(discover_queries()), metavar="NAME")
    query_parser.add_argument(
        "--warehouse",
        help="folder for the tables that the query stores; scratch space by default",
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser, warehouse_parser, output_parser],
        help="run Spark SQL on the stored tables",
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("statement")

    backlog_parser = subparsers.add_parser(
        "backlog",
        parents=[common_parser, warehouse_parser],
        help="estimate the addresses left to geocode",
    )
    backlog_parser.set_defaults(command=_show_backlog)

    export_parser = subparsers.add_parser(
        "export",
        parents=[common_parser, warehouse_parser],
        help="copy a stored table to a database",
    )
    export_parser.set_defaults(command=_run_export)
    export_parser.add_argument(
        "table", choices=Warehouse.table_names(), metavar="TABLE"
    )
    export_parser.add_argument("--jdbc-url", required=True)
    export_parser.add_argument(
        "--into", help="the table's name in the database, if it differs"
    )
    export_parser.add_argument(
        "--append",
        action="store_true",
        help="add to the database table instead of replacing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code, which is 1 if any task failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    return options.command(options)
