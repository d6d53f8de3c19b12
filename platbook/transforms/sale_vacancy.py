"""Transforms that join sales with vacancy data.

Vacancy is reported by calendar quarter. Mapping each date to its quarter first turns every point-in-time
lookup into an equi-join, which avoids a many-to-many join between a parcel's sales and its addresses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.dates import first_quarter_from, quarter_of, quarters_between
from platbook.functions.geo import has_valid_point
from platbook.operators.history import collapse_runs
from platbook.operators.proximity import sum_within_radius
from platbook.operators.ranking import first_per_group, top_n_per_group
from platbook.operators.skew import skew_join
from platbook.schemas import ADDRESS_MASTER, KEY, PARCEL_MASTER, PERIOD
from platbook.sources.scratch import materialize
from platbook.transforms.addresses import STATE_ONLY_TRACKING, drop_null_keys
from platbook.transforms.linking import get_matched_pairs
from platbook.transforms.ownership import get_acquisitions, ownership_periods
from platbook.transforms.sales import (
    SALE_ORDER_COLUMNS,
    PARCEL_KEY,
    current_sales,
    get_parcel_sales,
)
from platbook.transforms.vacancy import (
    VACANT,
    build_geocoded_observations,
    occupancy_status,
    parcel_vacancy,
)

PARCEL_QUARTER_KEY = ["parcel_id", "start_date"]


def _with_quarter(sales: DataFrame) -> DataFrame:
    return sales.withColumn("start_date", quarter_of("sale_date"))


def vacancy_at_sale(
    sales: DataFrame, snapshots: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each sold parcel's vacancy status as of the sale date, using runs to fill missing quarters."""
    runs = collapse_runs(drop_null_keys(snapshots), STATE_ONLY_TRACKING)
    gap_filled = runs.select(
        KEY,
        "address_vacancy_indicator",
        F.explode(quarters_between(*PERIOD)).alias("start_date"),
    )
    sales_with_quarter = _with_quarter(current_sales(sales, "parcel_id", "sale_date"))
    # Prevent a broadcast join: there is a row for every parcel and quarter, far more than there are sales.
    parcel_quarters = parcel_vacancy(gap_filled, links).hint("merge")
    sales_with_counts = skew_join(
        sales_with_quarter, parcel_quarters, PARCEL_QUARTER_KEY
    ).fillna(0, ["addresses", "vacant"])
    address_count = F.col("addresses")
    vacant_count = F.col("vacant")
    return sales_with_counts.select(
        "sale_id",
        "parcel_id",
        "sale_date",
        address_count.alias("known_addresses"),
        vacant_count.alias("vacant_addresses"),
        F.when(address_count == 0, "unknown")
        .otherwise(occupancy_status(address_count, vacant_count))
        .alias("status"),
    )


def reoccupancy_after_sale(sales: DataFrame, parcel_quarters: DataFrame) -> DataFrame:
    """Return the first reoccupancy date of parcels sold while fully vacant. Expects `parcel_vacancy` rows."""
    latest_first_window = Window.partitionBy("parcel_id").orderBy(F.desc("start_date"))
    occupied_date = F.when(F.col("status") != VACANT, F.col("start_date"))
    vacant_quarters = parcel_quarters.withColumns(
        {
            "reoccupied_on": F.min(occupied_date).over(latest_first_window),
            "last_observed": F.max("start_date").over(latest_first_window),
        }
    ).where(F.col("status") == VACANT)
    # Force a sort-merge join: both sides scale with the city, but Spark would broadcast sales based on file size.
    return skew_join(
        _with_quarter(get_parcel_sales(sales)),
        vacant_quarters.hint("merge"),
        PARCEL_QUARTER_KEY,
        "inner",
    ).select(
        "sale_id",
        "parcel_id",
        "sale_date",
        "reoccupied_on",
        F.datediff("reoccupied_on", "sale_date").alias("days_to_reoccupy"),
        "last_observed",
    )


def vacancy_near_sales(
    sales: DataFrame, snapshots: DataFrame, geocodes: DataFrame, radius_m: float = 100
) -> DataFrame:
    """Count total and vacant addresses within `radius_m` of each sale, in the quarter of the sale."""
    current = current_sales(sales, "sale_date", "longitude", "latitude")
    centres = materialize(
        _with_quarter(current.where(F.isnotnull("sale_date") & has_valid_point()))
    )
    measures = {
        "nearby_addresses": F.lit(1),
        "nearby_vacant": F.col("vacant").cast("int"),
    }
    points = build_geocoded_observations(snapshots, geocodes).withColumns(measures)
    return sum_within_radius(
        centres, points, ["start_date"], radius_m, list(measures)
    ).select("sale_id", *measures)


def owners_of_vacant_parcels(
    sales: DataFrame, parcel_quarters: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top owners by number of fully vacant parcels held on the first day of each quarter.

    Only a parcel's latest sale before each quarter is kept, which bounds the window partition size.
    """
    acquisitions = get_acquisitions(sales).withColumn(
        "start_date", first_quarter_from("sale_date")
    )
    transfers = first_per_group(
        acquisitions, PARCEL_QUARTER_KEY, [F.desc(name) for name in SALE_ORDER_COLUMNS]
    )
    timeline = parcel_quarters.select(*PARCEL_QUARTER_KEY, "status").unionByName(
        transfers.select(*PARCEL_QUARTER_KEY, "owner"), allowMissingColumns=True
    )
    transfers_first_window = Window.partitionBy("parcel_id").orderBy(
        "start_date", F.asc_nulls_first("status")
    )
    holdings = (
        timeline.withColumn(
            "owner", F.last("owner", ignorenulls=True).over(transfers_first_window)
        )
        .dropna()
        .groupBy("start_date", "owner")
        .agg(
            F.count("*").alias("parcels"),
            F.count_if(F.col("status") == VACANT).alias("vacant_parcels"),
        )
        .where(F.col("vacant_parcels") > 0)
    )
    ranked = top_n_per_group(
        holdings,
        ["start_date"],
        [F.desc("vacant_parcels"), "owner"],
        top_n,
        "owner_rank",
    )
    return ranked.select(
        "start_date", "owner", "owner_rank", "parcels", "vacant_parcels"
    )


def _get_latest_sale_per_parcel(sales: DataFrame) -> DataFrame:
    latest_first = [F.desc(name) for name in SALE_ORDER_COLUMNS]
    return first_per_group(
        get_parcel_sales(sales, "amt_sale_price"), PARCEL_KEY, latest_first
    ).withColumnsRenamed(
        {
            "sale_id": "last_sale_id",
            "sale_date": "last_sale_date",
            "amt_sale_price": "last_sale_price",
        }
    )


def address_master(
    addresses: DataFrame, geocodes: DataFrame, links: DataFrame, sales: DataFrame
) -> DataFrame:
    """Enrich each `addresses_with_vacancy` address with its location, parcel and that parcel's latest sale."""
    properties = skew_join(
        get_matched_pairs(links), _get_latest_sale_per_parcel(sales), PARCEL_KEY
    )
    return (
        drop_null_keys(addresses)
        .join(geocodes, KEY, "left")
        .join(properties, KEY, "left")
        .select(*ADDRESS_MASTER.names)
    )


def parcel_master(
    parcels: DataFrame, links: DataFrame, sales: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per parcel on the roll with its address count, owner, latest sale and latest-quarter vacancy."""
    latest_quarter = snapshots.agg(F.max("start_date")).first()[0]
    start_date = F.col("start_date")
    is_vacant = F.col("status") == VACANT
    latest_first_window = Window.partitionBy(*PARCEL_KEY).orderBy(start_date.desc())
    parcel_quarters = parcel_vacancy(snapshots, links).withColumn(
        "stays_vacant", F.min(is_vacant).over(latest_first_window)
    )
    vacancy = parcel_quarters.groupBy(*PARCEL_KEY).agg(
        F.max(F.when(start_date == latest_quarter, F.col("status"))).alias("status"),
        F.min(F.when(F.col("stays_vacant"), start_date)).alias("vacant_since"),
    )
    attribute_dfs = (
        get_matched_pairs(links)
        .groupBy(*PARCEL_KEY)
        .agg(F.count("*").alias("addresses")),
        ownership_periods(sales)
        .where(F.isnull("until_date"))
        .withColumnRenamed("from_date", "owned_since"),
        _get_latest_sale_per_parcel(sales),
        vacancy.where(F.isnotnull("status")),
    )
    master = parcels.select(*PARCEL_KEY).distinct()
    for attribute_df in attribute_dfs:
        master = master.join(attribute_df, list(PARCEL_KEY), "left")
    return master.fillna({"addresses": 0, "status": "unknown"}).select(
        *PARCEL_MASTER.names
    )
