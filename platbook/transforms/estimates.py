"""Approximate distinct counts and quantiles, using mergeable sketches to avoid shuffling every key or price."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.schemas import KEY, MONEY
from platbook.transforms.addresses import is_vacant, drop_null_keys
from platbook.transforms.sales import current_sales, sale_year

# 2**14 registers give distinct counts a standard error of about 0.8%.
HLL_PRECISION = 14

# Quantile rank error is at most about 0.15%, and results are exact for groups up to this size.
KLL_SIZE = 2_000


def _key_sketch() -> Column:
    return F.hll_sketch_agg(KEY, HLL_PRECISION).alias("sketch")


def _estimate_distinct_keys(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on input order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def key_count_estimate(snapshots: DataFrame) -> DataFrame:
    """Return the exact row count and estimated distinct keys per quarter, plus a total row with a null date."""
    per_quarter = snapshots.groupBy("start_date").agg(
        F.count("*").alias("row_count"), _key_sketch()
    )
    overall = per_quarter.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_quarter.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        "start_date",
        "row_count",
        _estimate_distinct_keys(F.col("sketch")).alias("key_estimate"),
    )


def vacancy_sketches(snapshots: DataFrame) -> DataFrame:
    """Build an HLL sketch of vacant address keys for each zip code and quarter."""
    vacant = drop_null_keys(snapshots).where(is_vacant() & F.isnotnull("zip_code"))
    return vacant.groupBy("zip_code", "start_date").agg(_key_sketch())


def vacant_address_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct addresses ever vacant by zip code and year. Null marks a total over that dimension."""
    yearly = sketches.withColumn("snapshot_year", F.year("start_date"))
    distinct_keys = _estimate_distinct_keys(F.hll_union_agg("sketch"))
    return yearly.cube("zip_code", "snapshot_year").agg(
        distinct_keys.alias("vacant_estimate")
    )


def sale_price_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Estimate price quantiles by property class and year. Sketching integer cents keeps each an actual sale price."""
    priced_sales = current_sales(
        sales, "sale_date", "amt_sale_price", "property_class_code"
    ).where(F.isnotnull("sale_date") & (F.col("amt_sale_price") > 0))
    sketches = priced_sales.groupBy("property_class_code", sale_year()).agg(
        F.count("*").alias("sale_count"),
        F.kll_sketch_agg_bigint(
            (F.col("amt_sale_price") * 100).cast("long"), KLL_SIZE
        ).alias("sketch"),
    )
    cents = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    quantiles = F.arrays_zip(
        F.lit(list(percentiles)).alias("pct"), cents.alias("cents")
    )
    return sketches.select("*", F.inline(quantiles)).select(
        "property_class_code",
        "sale_year",
        "pct",
        "sale_count",
        (F.col("cents").cast("decimal(20)") / 100).cast(MONEY).alias("price"),
    )
