"""Property sales transforms: deduplication, price statistics and comparables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.address import build_address_line, split_address_line
from platbook.functions.geo import has_valid_point
from platbook.functions.text import clean_columns
from platbook.operators.neighbours import RecentNeighbourFinder
from platbook.operators.ordered import ForwardFill, apply_to_ordered_groups
from platbook.operators.ranges import RangeIndex
from platbook.operators.ranking import exact_median, first_per_group
from platbook.operators.skew import HotKeys, skew_join, null_safe_skew_join
from platbook.schemas import SALE_FIELDS, SALES
from platbook.sources.scratch import materialize
from platbook.transforms.geocoding import (
    RESOLVER,
    UNRESOLVED,
    is_located,
    locate_on_ranges,
)
from platbook.transforms.linking import with_parcel_id

PARCEL_KEY = ["parcel_id"]
SALE_ORDER_COLUMNS = ["sale_date", "sale_id"]


def sale_year() -> Column:
    return F.year("sale_date").alias("sale_year")


def current_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each sale, with sale_id and `columns`, or all columns if none are given.

    Exports overlap and contain duplicates, so keep the row from the latest period and break ties by the other
    fields, descending. Columns after the last requested one cannot affect the result, so are not read or shuffled.
    """
    output_cols = list(dict.fromkeys(["sale_id", *columns])) if columns else SALES.names
    last_output_index = max(
        index for index, name in enumerate(SALE_FIELDS.names) if name in output_cols
    )
    order_by = [
        F.desc(name)
        for name in (
            "end_date",
            "start_date",
            *SALE_FIELDS.names[1 : last_output_index + 1],
        )
    ]
    return first_per_group(
        sales.where(F.isnotnull("sale_id")), ["sale_id"], order_by
    ).select(*output_cols)


def get_parcel_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return current sales with a non-null parcel id and sale date."""
    current = current_sales(sales, "parcel_id", "sale_date", *columns)
    return current.where(F.isnotnull("parcel_id") & F.isnotnull("sale_date"))


def get_market_sales(sales: DataFrame, *columns: str) -> DataFrame:
    """Return dated, arm's-length, single-parcel sales, whose `price` reflects the parcel's market value."""
    current = current_sales(
        sales,
        "sale_date",
        "amt_sale_price",
        "term_of_sale",
        "is_multi_parcel_sale",
        *columns,
    )
    return current.where(
        (F.col("term_of_sale") == "MARKET")
        & (F.col("is_multi_parcel_sale") == "N")
        & (F.col("amt_sale_price") > 0)
        & F.isnotnull("sale_date")
    ).select("sale_id", *columns, "sale_date", F.col("amt_sale_price").alias("price"))


def find_hot_parcel_keys(sales: DataFrame) -> HotKeys:
    """Find parcel ids that skew the sales data, such as the source's placeholder for unknown parcels."""
    return HotKeys.of(sales.where(F.isnotnull("parcel_id")), PARCEL_KEY)


def sale_parcel_repair(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Link each sale to a parcel on the roll by parcel id, falling back to an address match."""
    known_parcels = parcels.select(
        F.col("parcel_id").alias("given_parcel_id"), F.lit(True).alias("on_roll")
    ).distinct()
    standardized = current_sales(sales, "parcel_id", "address").select(
        "sale_id",
        F.col("parcel_id").alias("given_parcel_id"),
        *split_address_line(F.col("address")),
    )
    joined = skew_join(
        with_parcel_id(standardized, parcels), known_parcels, ["given_parcel_id"]
    )
    is_on_roll = F.col("on_roll")
    return joined.select(
        "sale_id",
        "given_parcel_id",
        F.when(is_on_roll, F.col("given_parcel_id"))
        .otherwise(F.col("parcel_id"))
        .alias("parcel_id"),
        F.when(is_on_roll, "given")
        .when(F.isnotnull("parcel_id"), "address")
        .otherwise("none")
        .alias("link_method"),
    )


def find_unlocated_sales(sales: DataFrame) -> DataFrame:
    """Return current sales without valid coordinates, which maps and proximity queries must exclude."""
    current = current_sales(
        sales, "parcel_id", "address", "zip_code", "longitude", "latitude"
    )
    return current.where(~has_valid_point()).drop("longitude", "latitude")


def locate_sales(
    unlocated: DataFrame, parcels: DataFrame, streets: RangeIndex
) -> DataFrame:
    """Geocode each sale to its parcel's centre (the minimum, if several), or else by street range interpolation."""
    point = F.struct("latitude", "longitude")
    centres = (
        parcels.where(has_valid_point())
        .groupBy(*PARCEL_KEY)
        .agg(F.min(point).alias("centre"))
    )
    parsed = unlocated.select(
        "sale_id",
        "parcel_id",
        *clean_columns("zip_code"),
        *split_address_line(F.col("address")),
    )
    requests = parsed.withColumn(
        "street_name", F.trim(build_address_line("direction", "street_name"))
    )
    method = (
        F.when(F.isnotnull("centre"), "parcel")
        .when(is_located(), RESOLVER)
        .otherwise(UNRESOLVED)
    )
    return skew_join(locate_on_ranges(requests, streets), centres, PARCEL_KEY).select(
        "sale_id",
        *(
            F.coalesce(f"centre.{axis}", axis).alias(axis)
            for axis in ("latitude", "longitude")
        ),
        method.alias("geocode_method"),
    )


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Pair each market sale with the parcel's previous one and compute the days held and price ratio."""

    def with_previous_sale(df: DataFrame, forward_fill: ForwardFill) -> DataFrame:
        return forward_fill(
            df,
            PARCEL_KEY,
            SALE_ORDER_COLUMNS,
            "previous",
            F.struct("sale_id", "sale_date", "price"),
        )

    market_sales = get_market_sales(sales, "parcel_id").where(F.isnotnull("parcel_id"))
    previous = F.col("previous")
    return (
        apply_to_ordered_groups(
            market_sales, find_hot_parcel_keys(sales), with_previous_sale
        )
        .where(previous.isNotNull())
        .select(
            *market_sales.columns,
            *(
                previous[name].alias(f"previous_{name}")
                for name in ("sale_id", "sale_date", "price")
            ),
            F.datediff("sale_date", previous["sale_date"]).alias("held_days"),
            (F.col("price").cast("double") / previous["price"].cast("double")).alias(
                "price_ratio"
            ),
        )
    )


def neighborhood_prices(sales: DataFrame) -> DataFrame:
    """Aggregate market sales by neighborhood and year: count, volume, exact median and its year-over-year ratio."""
    group_keys = ["neighborhood", "sale_year"]
    market_sales = materialize(
        get_market_sales(sales, "neighborhood").select(
            "neighborhood", sale_year(), "price"
        )
    )
    totals = market_sales.groupBy(*group_keys).agg(
        F.count("*").alias("sale_count"), F.sum("price").alias("total_price")
    )
    yearly_stats = null_safe_skew_join(
        totals,
        exact_median(market_sales, group_keys, "price", "median_price"),
        group_keys,
    )
    prior_year_window = (
        Window.partitionBy("neighborhood").orderBy("sale_year").rangeBetween(-1, -1)
    )
    return yearly_stats.withColumn(
        "median_ratio",
        F.col("median_price") / F.max("median_price").over(prior_year_window),
    )


def comparable_sales(
    sales: DataFrame,
    max_comparables: int = 5,
    radius_m: int = 500,
    lookback_days: int = 365,
) -> DataFrame:
    """For each market sale, find the nearest market sales of other parcels within the lookback period."""
    market_sales = get_market_sales(sales, "parcel_id", "longitude", "latitude")
    market_sales = materialize(
        market_sales.where(has_valid_point() & F.isnotnull("parcel_id"))
    )
    nearest = RecentNeighbourFinder(max_comparables, radius_m, lookback_days).of(
        market_sales, "sale_id", "parcel_id", "sale_date"
    )
    prices = market_sales.select(F.col("sale_id").alias("neighbour"), "price")
    return skew_join(nearest, prices, ["neighbour"]).select(
        "sale_id",
        F.col("rank").alias("comparable_rank"),
        F.col("neighbour").alias("comparable_sale_id"),
        "distance_m",
        F.col("price").alias("comparable_price"),
    )
