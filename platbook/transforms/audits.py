"""Data quality checks for problems that schema validation does not catch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.dates import quarters_between
from platbook.operators.validation import SchemaValidation
from platbook.schemas import GEOCODES, KEY, SNAPSHOT_FIELDS, STATE_COLUMNS
from platbook.sources.manifest import ADDRESS_FEED
from platbook.sources.scratch import materialize
from platbook.transforms.geocoding import lacks_point


def delivery_calendar(snapshots: DataFrame, manifest: DataFrame) -> DataFrame:
    """Report each quarter's status (loaded, waiting, reissued or missing) and its data quality counts."""
    per_state = snapshots.groupBy(KEY, "start_date", F.struct(*STATE_COLUMNS)).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("file_release_date") > F.col("end_date")).alias("late"),
    )
    per_key = per_state.groupBy(KEY, "start_date").agg(
        F.sum("rows").alias("rows"),
        F.sum("late").alias("late"),
        (F.count("*") > 1).alias("conflicting"),
    )
    has_key = F.isnotnull(KEY)
    metrics = {
        "row_count": F.sum("rows"),
        "address_keys": F.count_if(has_key),
        "unkeyed_rows": F.sum(F.when(~has_key, F.col("rows"))),
        "repeated_keys": F.count_if(has_key & (F.col("rows") > 1)),
        "conflicting_keys": F.count_if(has_key & F.col("conflicting")),
        "late_rows": F.sum("late"),
    }
    loaded = per_key.groupBy("start_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    waiting = manifest.where(F.col("feed") == ADDRESS_FEED).select(
        "start_date", F.lit(True).alias("waiting")
    )
    known_quarters = materialize(loaded.join(waiting.distinct(), "start_date", "full"))

    quarter_range = known_quarters.agg(
        quarters_between(F.min("start_date"), F.max("start_date")).alias("quarters")
    )
    is_loaded = F.isnotnull("row_count")
    is_waiting = F.isnotnull("waiting")
    status = (
        F.when(is_loaded & is_waiting, "reissued")
        .when(is_loaded, "loaded")
        .when(is_waiting, "waiting")
        .otherwise("missing")
    )
    calendar = quarter_range.select(F.explode("quarters").alias("start_date")).join(
        known_quarters, "start_date", "left"
    )
    return calendar.select("start_date", status.alias("status"), *metrics).fillna(
        0, list(metrics)
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute the null count, distinct count and most frequent value of each column per quarter.

    A shifted file layout or a changed code set shows up as an abrupt change between consecutive quarters.
    """
    column_names = SNAPSHOT_FIELDS.names
    string_values = F.array(*(F.col(name).cast("string") for name in column_names))
    cells = snapshots.select(
        "start_date", F.posexplode(string_values).alias("position", "value")
    )
    value_counts = cells.groupBy("start_date", "position", "value").count()
    most_frequent = F.min(
        F.when(
            F.isnotnull("value"), F.struct((-F.col("count")).alias("rarity"), "value")
        )
    )
    return value_counts.groupBy(
        "start_date", F.get(F.lit(column_names), "position").alias("column_name")
    ).agg(
        F.sum(F.when(F.isnull("value"), F.col("count")).otherwise(0)).alias(
            "null_rows"
        ),
        F.count("value").alias("distinct_values"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_rows"),
    )


def geocode_audit(geocodes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per stored geocode and data quality issue. Fails if the table violates its schema."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    geom = F.col("geom")
    checks = {
        "orphan": F.isnull("in_snapshots"),
        "half_point": latitude.isNull() != longitude.isNull(),
        "out_of_range": ~latitude.between(-90, 90) | ~longitude.between(-180, 180),
        "zero_point": (latitude == 0) & (longitude == 0),
        "bad_confidence": ~F.col("confidence").between(0, 1),
        "missing_geom": lacks_point(),
        "stale_geom": geom.isNotNull()
        & ~(geom["x"].eqNullSafe(longitude) & geom["y"].eqNullSafe(latitude)),
    }
    known_keys = snapshots.select(KEY, F.lit(True).alias("in_snapshots")).distinct()
    issues = F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    validated = (
        SchemaValidation(geocodes, GEOCODES).strict().join(known_keys, KEY, "left")
    )
    return validated.select(KEY, F.explode(issues).alias("issue")).where(
        F.isnotnull("issue")
    )
