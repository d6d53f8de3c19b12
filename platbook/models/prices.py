"""Predict parcel sale prices and compute a yearly repeat-sales price index."""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from platbook.functions.geo import has_valid_point
from platbook.models.fitting import PredictionResult, fit_huber_regression
from platbook.operators.skew import skew_join
from platbook.schemas import DOUBLE, LONG, build_schema
from platbook.sources.frames import create_local_dataframe
from platbook.sources.scratch import materialize
from platbook.transforms.sales import PARCEL_KEY, get_market_sales

# Sales whose absolute log-price residual exceeds this, such as nominal amounts or typos, are downweighted.
HUBER_DELTA = 0.5

# The piecewise linear price trend has a knot this many years before the end of the training data.
RECENT_YEARS = 3

# A group's premium is shrunk as if it had this many additional sales with zero premium.
SHRINKAGE = 3
NUM_FOLDS = 5

CELLS_PER_DEGREE = 256
PREMIUM_GROUPS = (
    "property_class_code",
    "neighborhood",
    "ecf_neighborhood",
    "map_cell",
    "parcel_id",
)


def _building_features(cutoff: date) -> dict[str, Column]:
    years = F.datediff("sale_date", F.lit(cutoff)) / 365.25
    log_area = F.log("floor_area")
    return {
        "log_area": F.coalesce(log_area, F.lit(0.0)),
        "area_unknown": log_area.isNull().cast("double"),
        "built": F.coalesce((F.col("year_built") - 1950) / 50, F.lit(0.0)),
        "built_unknown": F.isnull("year_built").cast("double"),
        "trend": years,
        "recent_trend": F.greatest(years, F.lit(-RECENT_YEARS)),
    }


def _with_premiums(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Target-encode each of a sale's groups with its out-of-fold weighted mean `residual`.

    A sale with a null residual has no fold, so it uses all folds. Leave-one-out encoding would leak the target,
    as a regression could recover the sale's own price from a large group's mean.
    """
    groups = F.posexplode(F.array(*PREMIUM_GROUPS)).alias("kind", "group")
    fold = F.when(F.isnotnull("residual"), F.pmod(F.hash("sale_id"), NUM_FOLDS)).alias(
        "fold"
    )
    memberships = df.select("sale_id", "residual", fold, groups)

    def out_of_fold_mean(excluded_fold: int) -> Column:
        weight = F.when(
            F.col("fold") != excluded_fold,
            HUBER_DELTA / F.greatest(F.abs("residual"), F.lit(HUBER_DELTA)),
        )
        return F.sum(weight * F.col("residual")) / (F.sum(weight) + SHRINKAGE)

    group_means = memberships.groupBy("kind", "group").agg(
        F.array(*map(out_of_fold_mean, range(NUM_FOLDS + 1))).alias("means")
    )
    premium = F.get("means", F.coalesce("fold", F.lit(NUM_FOLDS)))
    premium_columns = [f"{group}_premium" for group in PREMIUM_GROUPS]
    pivot_exprs = [
        F.max(F.when(F.col("kind") == kind, premium)).alias(name)
        for kind, name in enumerate(premium_columns)
    ]
    premiums = (
        skew_join(memberships, group_means, ["kind", "group"])
        .groupBy("sale_id")
        .agg(*pivot_exprs)
    )
    return df.join(premiums, "sale_id").fillna(0.0, premium_columns), premium_columns


def predict_prices(
    sales: DataFrame, parcels: DataFrame, cutoff: date
) -> PredictionResult:
    """Predict prices for market sales on or after `cutoff`, training only on earlier sales.

    A first regression fits log price on building and date features. A second fits its residuals on the
    premiums observed in other sales of the same property class, area and parcel.
    """
    parcel_attributes = parcels.groupBy(*PARCEL_KEY).agg(
        *(F.avg(name).alias(name) for name in ("floor_area", "year_built"))
    )
    market_sales = get_market_sales(
        sales,
        *(name for name in PREMIUM_GROUPS if name != "map_cell"),
        "longitude",
        "latitude",
    )
    grid_cell = F.concat_ws(
        " ",
        *(
            F.floor(F.col(axis) * CELLS_PER_DEGREE)
            for axis in ("longitude", "latitude")
        ),
    )
    building_features = _building_features(cutoff)
    train_log_price = F.when(F.col("sale_date") < cutoff, F.log("price"))
    df = materialize(
        skew_join(market_sales, parcel_attributes, PARCEL_KEY).withColumns(
            {
                **building_features,
                "map_cell": F.when(has_valid_point(), grid_cell),
                "log_price": train_log_price,
            }
        )
    )

    median = df.agg(F.percentile_approx("log_price", 0.5)).first()[0] or 0.0
    is_training = F.isnotnull("log_price")
    base_estimate = fit_huber_regression(
        df.where(is_training), list(building_features), "log_price", HUBER_DELTA
    )
    df, premium_columns = _with_premiums(
        df.withColumn("residual", F.col("log_price") - base_estimate)
    )
    df = materialize(df)
    estimate = base_estimate + fit_huber_regression(
        df.where(is_training), premium_columns, "residual", HUBER_DELTA
    )

    predicted_price = F.greatest(F.round(F.exp(estimate), 2), F.lit(0.01)).alias(
        "predicted_price"
    )
    holdout_df = df.where(F.col("sale_date") >= cutoff).select(
        "sale_id", "price", predicted_price
    )
    log_predictions = {
        "median_error": F.log("predicted_price"),
        "median_error_of_one_price": F.lit(median),
    }
    metrics = holdout_df.agg(
        *(
            F.percentile_approx(F.abs(prediction - F.log("price")), 0.5).alias(name)
            for name, prediction in log_predictions.items()
        )
    )
    return PredictionResult(holdout_df, metrics.first().asDict())


def price_index(repeat_sales: DataFrame) -> DataFrame:
    """Fit a yearly repeat-sales index by least squares, with the first year at 100 (Bailey, Muth and Nourse, 1963).

    Only a count and a sum for each pair of years are collected to the driver. Years that are not
    connected to the first year by a chain of repeat sales get a null index.
    """
    year_pairs = (
        repeat_sales.groupBy(
            F.year("previous_sale_date").alias("bought"),
            F.year("sale_date").alias("sold"),
        )
        .agg(F.count("*").alias("pairs"), F.sum(F.log("price_ratio")).alias("growth"))
        .where(F.col("bought") != F.col("sold"))
        .collect()
    )
    years = sorted({year for row in year_pairs for year in (row.bought, row.sold)})
    pair_counts = np.zeros((len(years), len(years)))
    log_growth = np.zeros(len(years))
    for row in year_pairs:
        year_indices = [years.index(row.bought), years.index(row.sold)]
        pair_counts[year_indices, year_indices[::-1]] += row.pairs
        log_growth[year_indices] += (-row.growth, row.growth)

    connected = np.arange(len(years)) == 0
    for _ in years:
        connected |= pair_counts[connected].any(axis=0)
    free_indices = np.flatnonzero(connected)[1:]
    pairs_per_year = pair_counts.sum(axis=0)
    log_levels = np.zeros(len(years))
    log_levels[free_indices] = np.linalg.solve(
        (np.diag(pairs_per_year) - pair_counts)[np.ix_(free_indices, free_indices)],
        log_growth[free_indices],
    )

    index_values = [
        100 * math.exp(level) if is_connected else None
        for level, is_connected in zip(log_levels, connected)
    ]
    schema = build_schema(sale_year=IntegerType(), pairs=LONG, price_index=DOUBLE)
    return create_local_dataframe(
        repeat_sales.sparkSession,
        zip(years, map(int, pairs_per_year), index_values),
        schema,
    )
