"""Temporal and spatial vacancy metrics.

Most transforms start from observations. An observation is one address key in one quarter, and is vacant if
any of the key's rows in that quarter is. A key has at most one observation per quarter regardless of its row
count, so window partitions by key are always small.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.address import is_street_address
from platbook.functions.dates import last_day_of_quarter, quarter_number
from platbook.functions.geo import has_valid_point
from platbook.functions.logic import all_of
from platbook.functions.text import clean_columns
from platbook.operators.history import get_loaded_periods, compute_quarterly_presence
from platbook.operators.ordered import ForwardFill, apply_to_ordered_groups
from platbook.operators.proximity import with_spatial_clusters
from platbook.operators.skew import HotKeys
from platbook.schemas import KEY
from platbook.settings import ROWS_PER_SORT_TASK
from platbook.transforms.addresses import (
    BUILDING_FIELDS,
    UNIT_FIELDS,
    is_vacant,
    drop_null_keys,
)
from platbook.transforms.linking import get_matched_pairs

VACANT = "vacant"
PARTLY_VACANT = "partly_vacant"
OCCUPIED = "occupied"
ABSENT = "absent"


def build_vacancy_observations(
    snapshots: DataFrame, attributes: DataFrame | None = None
) -> DataFrame:
    """Return one row per key and quarter with a `vacant` flag, inner joined to `attributes` if provided."""
    return compute_quarterly_presence(snapshots, [KEY], attributes, vacant=is_vacant())


def build_observations_with_aggregates(
    snapshots: DataFrame, *aggregates: Column
) -> DataFrame:
    """Build observations with extra aggregates, at about twice the cost of `build_vacancy_observations`."""
    return (
        drop_null_keys(snapshots)
        .groupBy(KEY, "start_date")
        .agg(F.max(is_vacant()).alias("vacant"), *aggregates)
    )


def build_geocoded_observations(snapshots: DataFrame, geocodes: DataFrame) -> DataFrame:
    return build_vacancy_observations(
        snapshots,
        geocodes.where(has_valid_point()).select(KEY, "longitude", "latitude"),
    )


def vacancy_count_exprs() -> list[Column]:
    return [F.count("*").alias("addresses"), F.count_if("vacant").alias("vacant")]


def vacancy_sum_exprs() -> list[Column]:
    return [F.sum("addresses").alias("addresses"), F.sum("vacant").alias("vacant")]


def occupancy_status(address_count: Column, vacant_count: Column) -> Column:
    return (
        F.when(vacant_count == 0, OCCUPIED)
        .when(vacant_count == address_count, VACANT)
        .otherwise(PARTLY_VACANT)
    )


def vacancy_rates(snapshots: DataFrame) -> DataFrame:
    """Compute quarterly vacancy by zip code, by county and overall, with the year-over-year change."""
    area_cols = ["county_name", "zip_code"]
    observations = build_observations_with_aggregates(
        snapshots, *(F.min(name).alias(name) for name in area_cols)
    )
    by_zip = observations.groupBy("start_date", *area_cols).agg(*vacancy_count_exprs())
    level = (
        F.when(F.grouping("county_name") == 1, "all")
        .when(F.grouping("zip_code") == 1, "county")
        .otherwise("zip")
    )
    by_area = by_zip.rollup("start_date", *area_cols).agg(
        level.alias("area_level"), *vacancy_sum_exprs()
    )
    prior_year_window = (
        Window.partitionBy("area_level", *area_cols)
        .orderBy(quarter_number("start_date"))
        .rangeBetween(-4, -4)
    )
    return by_area.where(F.isnotnull("start_date")).select(
        "start_date",
        "area_level",
        *area_cols,
        "addresses",
        "vacant",
        (F.col("vacant") / F.col("addresses")).alias("vacancy_rate"),
        (F.col("vacant") - F.max("vacant").over(prior_year_window)).alias(
            "vacant_change"
        ),
    )


def vacancy_spells(snapshots: DataFrame) -> DataFrame:
    """Return each address's spells of consecutive vacant observations. Missing quarters do not end a spell."""
    address_window = Window.partitionBy(KEY).orderBy("start_date")
    observations = build_vacancy_observations(snapshots).withColumns(
        {
            "occupied_before": F.count_if(~F.col("vacant")).over(address_window),
            "next_reading": F.lead("start_date").over(address_window),
        }
    )
    return (
        observations.where("vacant")
        .groupBy(KEY, "occupied_before")
        .agg(
            F.min("start_date").alias("start_date"),
            last_day_of_quarter(F.max("start_date")).alias("end_date"),
            F.count("*").alias("quarters"),
            (F.col("occupied_before") == 0).alias("from_first"),
            F.max_by("next_reading", "start_date").alias("reoccupied_on"),
        )
        .drop("occupied_before")
    )


def vacancy_survival(spells: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of vacancy duration from spells with an observed start.

    The unpartitioned window has one row per spell length, so its size is bounded by the number of quarters.
    """
    counts_by_length = (
        spells.where(~F.col("from_first"))
        .groupBy(F.col("quarters").alias("length"))
        .agg(F.count("*").alias("spells"), F.count("reoccupied_on").alias("ended"))
    )
    is_final_quarter = (F.col("quarters") == F.col("length")).cast("long")
    life_table = (
        counts_by_length.withColumn(
            "quarters", F.explode(F.sequence(F.lit(1), "length"))
        )
        .groupBy("quarters")
        .agg(
            F.sum("spells").alias("at_risk"),
            F.sum(is_final_quarter * F.col("ended")).alias("ended"),
            F.sum(is_final_quarter * (F.col("spells") - F.col("ended"))).alias(
                "censored"
            ),
        )
    )
    survival_rate = 1 - F.col("ended") / F.col("at_risk")
    return life_table.withColumn(
        "still_vacant", F.product(survival_rate).over(Window.orderBy("quarters"))
    )


def vacancy_transitions(snapshots: DataFrame) -> DataFrame:
    """Count address transitions among vacant, occupied and absent between consecutive loaded quarters."""
    address_window = Window.partitionBy(KEY).orderBy("start_date")
    status = F.when(F.col("vacant"), VACANT).otherwise(OCCUPIED)
    observations = build_vacancy_observations(snapshots).select(
        "start_date",
        status.alias("status"),
        F.lag(status).over(address_window).alias("status_before"),
        F.lag("start_date").over(address_window).alias("seen_before"),
        F.lead("start_date").over(address_window).alias("seen_next"),
    )
    pattern_counts = (
        observations.groupBy(*observations.columns)
        .count()
        .join(get_loaded_periods(snapshots), "start_date")
    )

    def build_transition(
        from_date_col: str, to_date_col: str, from_status: Column, to_status: Column
    ) -> Column:
        dates = F.col(from_date_col).alias("previous_start_date"), F.col(
            to_date_col
        ).alias("start_date")
        return F.struct(
            *dates, from_status.alias("from_status"), to_status.alias("to_status")
        )

    previous_status = F.when(
        F.col("seen_before") == F.col("previous_start_date"), F.col("status_before")
    ).otherwise(ABSENT)
    incoming_transition = build_transition(
        "previous_start_date", "start_date", previous_status, F.col("status")
    )
    exit_transition = F.when(
        ~F.col("seen_next").eqNullSafe(F.col("next_start_date")),
        build_transition(
            "start_date", "next_start_date", F.col("status"), F.lit(ABSENT)
        ),
    )
    counts = (
        pattern_counts.select(
            "count", F.inline(F.array(incoming_transition, exit_transition))
        )
        .dropna()
        .groupBy("start_date", "from_status", "to_status", "previous_start_date")
        .agg(F.sum("count").alias("addresses"))
    )
    from_status_total = F.sum("addresses").over(
        Window.partitionBy("start_date", "from_status")
    )
    return counts.withColumn("share", F.col("addresses") / from_status_total)


def building_vacancy(snapshots: DataFrame) -> DataFrame:
    """Count total and vacant units per quarter for each building with at least two units.

    Rows are shuffled once, by quarter and street, so neighbouring addresses are colocated and compress well.
    Only streets too large for one task are partitioned by unit, which requires a second shuffle.
    """
    spark = snapshots.sparkSession
    # Hash collisions only place streets in the same partition. HotKeys requires a nullable column.
    street_hash = F.nullif(F.hash("start_date", "zip_code", "street_name"), F.lit(0))
    addresses = (
        snapshots.where(F.isnotnull("street_num") & is_street_address())
        .select(
            "start_date",
            *clean_columns(*BUILDING_FIELDS, *UNIT_FIELDS),
            is_vacant().alias("vacant"),
        )
        .withColumn("_street", street_hash)
    )
    hot_keys = HotKeys.of(addresses, ["_street"])
    non_skewed, skewed = hot_keys.split(addresses)
    # Partitioning by street gives uneven sizes, so target half the usual rows per task.
    num_partitions = max(
        ceil(2 * hot_keys.ordinary_rows / ROWS_PER_SORT_TASK.of(spark)),
        spark.sparkContext.defaultParallelism,
    )
    buildings = _count_units_with_window(
        non_skewed.repartition(num_partitions, "_street")
    )
    if skewed is not None:
        buildings = buildings.unionByName(_count_units_with_aggregation(skewed))
    return buildings.where(F.col("units") > 1)


def _count_units_with_window(df: DataFrame) -> DataFrame:
    """Count units in buildings with multiple rows. A single sort uses less memory than two aggregations."""
    building_keys = ["start_date", *BUILDING_FIELDS]
    # Leading with a hash makes sorting strings cheap. A unit's last row is vacant if any of its rows is.
    building_window = Window.partitionBy("_digest", "_street", *building_keys).orderBy(
        *UNIT_FIELDS, "vacant"
    )
    flagged = df.withColumn("_digest", F.xxhash64(*building_keys)).withColumns(
        {
            "_ends_unit": ~all_of(
                F.lead(name).over(building_window).eqNullSafe(F.col(name))
                for name in UNIT_FIELDS
            ),
            "_is_first": F.row_number().over(building_window) == 1,
            "_is_last": F.lead("vacant").over(building_window).isNull(),
        }
    )
    units = flagged.where(
        F.col("_ends_unit") & ~(F.col("_is_first") & F.col("_is_last"))
    )
    running_window = building_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    counts = {
        "units": F.count("*").over(running_window),
        "vacant_units": F.count_if("vacant").over(running_window),
    }
    return units.withColumns(counts).where("_is_last").select(*building_keys, *counts)


def _count_units_with_aggregation(df: DataFrame) -> DataFrame:
    building_keys = ["start_date", *BUILDING_FIELDS]
    units = df.groupBy(*building_keys, *UNIT_FIELDS).agg(
        F.max("vacant").alias("vacant")
    )
    return units.groupBy(*building_keys).agg(
        F.count("*").alias("units"), F.count_if("vacant").alias("vacant_units")
    )


def parcel_vacancy(snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Return the linked address count, vacant count and occupancy status per parcel and quarter."""
    counts = (
        build_vacancy_observations(snapshots, get_matched_pairs(links))
        .groupBy("parcel_id", "start_date")
        .agg(*vacancy_count_exprs())
    )
    return counts.withColumn(
        "status", occupancy_status(F.col("addresses"), F.col("vacant"))
    )


def route_vacant_stretches(snapshots: DataFrame) -> DataFrame:
    """Find runs of two or more consecutive stops on a carrier route where every address is vacant."""
    route_keys = ["start_date", "zip_code", "route_num"]
    stop_keys = [*route_keys, "walk_sequence"]
    route_addresses = snapshots.where(all_of(map(F.isnotnull, stop_keys)))
    stops = route_addresses.groupBy(*stop_keys).agg(F.min(is_vacant()).alias("vacant"))

    def find_vacant_runs(df: DataFrame, forward_fill: ForwardFill) -> DataFrame:
        occupied_stop = F.when(~F.col("vacant"), F.col("walk_sequence"))
        return (
            forward_fill(
                df, route_keys, ["walk_sequence"], "last_occupied", occupied_stop
            )
            .where("vacant")
            .groupBy(*route_keys, "last_occupied")
            .agg(
                F.min("walk_sequence").alias("first_sequence"),
                F.max("walk_sequence").alias("last_sequence"),
                F.count("*").alias("stops"),
            )
        )

    return (
        apply_to_ordered_groups(
            stops, HotKeys.of(route_addresses, route_keys), find_vacant_runs
        )
        .where(F.col("stops") > 1)
        .drop("last_occupied")
    )


def vacancy_grid(
    snapshots: DataFrame, geocodes: DataFrame, cells_per_degree: int = 256
) -> DataFrame:
    """Aggregate quarterly vacancy on a regular grid, smoothing the rate over each cell and its neighbours."""
    x, y = (
        F.floor(F.col(axis) * cells_per_degree) for axis in ("longitude", "latitude")
    )
    observations = build_geocoded_observations(snapshots, geocodes)
    cells = observations.groupBy("start_date", x.alias("x"), y.alias("y")).agg(
        *vacancy_count_exprs()
    )
    is_centre_cell = (F.col("x") == F.col("cell_x")) & (F.col("y") == F.col("cell_y"))
    return (
        cells.withColumn(
            "cell_x", F.explode(F.sequence(F.col("x") - 1, F.col("x") + 1))
        )
        .withColumn("cell_y", F.explode(F.sequence(F.col("y") - 1, F.col("y") + 1)))
        .groupBy("start_date", "cell_x", "cell_y")
        .agg(
            *(
                F.sum(F.when(is_centre_cell, F.col(name))).alias(name)
                for name in ("addresses", "vacant")
            ),
            (F.sum("vacant") / F.sum("addresses")).alias("smoothed_rate"),
        )
        .where(F.isnotnull("addresses"))
    )


def vacancy_clusters(
    snapshots: DataFrame, geocodes: DataFrame, radius_m: float = 30
) -> DataFrame:
    """Spatially cluster vacant addresses in each quarter, identifying each cluster by its minimum key."""
    vacant = build_geocoded_observations(snapshots.where(is_vacant()), geocodes)
    clusters = with_spatial_clusters(
        vacant, ["start_date"], KEY, radius_m, "cluster_key", "cluster_size"
    )
    return clusters.select("start_date", KEY, "cluster_key", "cluster_size")
