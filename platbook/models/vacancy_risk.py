"""Predict the risk that an occupied address becomes vacant within a year.

The model trains on earlier forecast origins whose one-year outcome is already known. Features come from an
address's own history and the vacancy rates of its street, route and zip code.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.dates import quarter_number
from platbook.functions.text import cleaned
from platbook.models.fitting import (
    PredictionResult,
    area_under_roc,
    fit_logistic_regression,
)
from platbook.operators.skew import skew_join
from platbook.schemas import KEY
from platbook.sources.scratch import materialize
from platbook.transforms.vacancy import build_observations_with_aggregates

AREA_KEYS = {
    "street": ("zip_code", "street_name"),
    "route": ("zip_code", "route_num"),
    "zip": ("zip_code",),
}
INDICATOR_FEATURES = {
    "seasonal": ("seasonal_delivery_indicator", "Y"),
    "mail_to_box": ("throw_back_indicator", "Y"),
    "gets_no_mail": ("general_nostat_indicator", "Y"),
    "residential": ("delivery_point_usage_code", "A"),
    "high_rise": ("record_type_code", "H"),
}

# Area rates are smoothed towards this prior, which is weighted as this many addresses.
PRIOR_RATE, PRIOR_WEIGHT = 0.08, 15


def _build_observations(snapshots: DataFrame, origins: Sequence[date]) -> DataFrame:
    """For each origin and key observed at it, return the observation, vacancy history and one-year outcome."""
    areas = [
        F.min(F.xxhash64(*map(cleaned, columns))).alias(name)
        for name, columns in AREA_KEYS.items()
    ]
    indicators = [
        F.max(F.col(column).eqNullSafe(value)).alias(name)
        for name, (column, value) in INDICATOR_FEATURES.items()
    ]
    lag_quarters = quarter_number("origin") - quarter_number("start_date")
    vacant = F.col("vacant")

    def max_over_lags(min_lag: int, max_lag: int, value: Column) -> Column:
        return F.max(F.when(lag_quarters.between(min_lag, max_lag), value))

    return (
        build_observations_with_aggregates(snapshots, *areas, *indicators)
        .repartition(KEY)
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .groupBy(KEY, "origin")
        .agg(
            *(
                max_over_lags(0, 0, F.col(name)).alias(name)
                for name in ("vacant", *AREA_KEYS, *INDICATOR_FEATURES)
            ),
            F.avg(F.when(lag_quarters >= 0, vacant.cast("double"))).alias(
                "vacant_share"
            ),
            F.coalesce(max_over_lags(1, 4, vacant), F.lit(False)).alias(
                "vacant_lately"
            ),
            max_over_lags(-4, -1, vacant).alias("turned_vacant"),
        )
        .where(vacant.isNotNull())
    )


def _smoothed_log_rate(total: Column, address_count: Column) -> Column:
    return F.log((total + PRIOR_RATE * PRIOR_WEIGHT) / (address_count + PRIOR_WEIGHT))


def _with_features(observations: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the occupied observations with their features. Area rates exclude the address itself (leave-one-out)."""
    df = observations.withColumn("ever_vacant", F.col("vacant_share") > 0)
    features = [*INDICATOR_FEATURES, "vacant_share", "vacant_lately", "ever_vacant"]
    occupied = df.where(~F.col("vacant"))
    for area in AREA_KEYS:
        rates = {
            f"{area}_{name}": F.col(name).cast("double")
            for name in ("vacant", "vacant_share", "ever_vacant")
        }
        totals = df.groupBy("origin", area).agg(
            F.count("*").alias("size"),
            *(F.sum(value).alias(name) for name, value in rates.items()),
        )
        other_count = F.col("size") - 1
        occupied = (
            skew_join(occupied, totals, ["origin", area])
            .withColumns(
                {
                    name: _smoothed_log_rate(F.col(name) - value, other_count)
                    for name, value in rates.items()
                }
            )
            .drop("size")
        )
        features += rates
    return occupied, features


def vacancy_risk(
    snapshots: DataFrame, quarter: date, training_years: int = 3
) -> PredictionResult:
    """Score each address occupied in `quarter`. Later rows only supply the turned_vacant label for evaluation."""
    origins = [
        quarter.replace(year=quarter.year - years)
        for years in range(training_years + 1)
    ]
    df, features = _with_features(materialize(_build_observations(snapshots, origins)))
    df = materialize(df)
    train_df = df.where((F.col("origin") < quarter) & F.isnotnull("turned_vacant"))
    risk = F.round(fit_logistic_regression(train_df, features, "turned_vacant"), 6)
    scored = df.where(F.col("origin") == quarter).select(
        KEY, "turned_vacant", risk.alias("risk")
    )
    means = scored.dropna().agg(
        F.avg("risk").alias("mean_risk"),
        F.avg(F.col("turned_vacant").cast("int")).alias("share_turned"),
    )
    return PredictionResult(
        scored,
        {
            "area_under_roc": area_under_roc(scored, "turned_vacant", "risk"),
            **means.first().asDict(),
        },
    )
