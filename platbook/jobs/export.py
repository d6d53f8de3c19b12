"""Export warehouse tables to a relational database for downstream users and tools."""

from pyspark.sql import functions as F

from platbook.functions.geo import point_text
from platbook.jobs.report import Report, report
from platbook.schemas import POINT
from platbook.sources.database import Database
from platbook.sources.table import Table


def export_table(
    table: Table, database: Database, name: str, append: bool = False
) -> Report:
    """Overwrite or append to the database table `name`. Points are written as EWKT, which PostGIS casts to geometry."""
    point_columns = {
        field.name: point_text(F.col(field.name))
        for field in table.schema
        if field.dataType == POINT
    }
    df = table.read().withColumns(point_columns)
    write = database.append if append else database.replace
    write(name, df)
    return report(f"Rows exported to {name}", df.count())
