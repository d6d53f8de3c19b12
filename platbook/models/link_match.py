"""A match probability model for address-parcel pairs, trained on manual review decisions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.address import build_address_line, split_address_line
from platbook.functions.geo import distance_m, valid_point
from platbook.functions.logic import all_of
from platbook.models.fitting import (
    PredictionResult,
    area_under_roc,
    fit_logistic_regression,
)
from platbook.operators.skew import skew_join
from platbook.schemas import KEY
from platbook.sources.scratch import materialize
from platbook.transforms.linking import ADDRESS_MATCH_RULE, parcel_address_line


def _address_struct(line: Column) -> Column:
    return F.struct(*split_address_line(line), "zip_code", valid_point().alias("point"))


def _similarity_features(
    mail_address: Column, parcel_address: Column
) -> dict[str, Column]:
    """Build similarity features for two addresses, each from 0 to 1, or null if either value is missing."""

    def house_number(address: Column) -> Column:
        return F.regexp_extract(address["house_number"], "^[0-9]+", 0).try_cast(
            "double"
        )

    number_diff = F.abs(house_number(mail_address) - house_number(parcel_address))
    names = mail_address["street_name"], parcel_address["street_name"]
    name_similarity = 1 - F.try_divide(
        F.levenshtein(*names), F.greatest(*map(F.length, names))
    )
    distance_metres = distance_m(mail_address["point"], parcel_address["point"])
    return {
        "same_number": number_diff == 0,
        "next_door": number_diff == 2,
        "number_nearness": 1 / (1 + number_diff / 10),
        "name_likeness": name_similarity,
        "same_door": (number_diff == 0) & (name_similarity >= 0.7),
        "same_direction": mail_address["direction"] == parcel_address["direction"],
        "same_type": mail_address["street_type"] == parcel_address["street_type"],
        "same_zip": mail_address["zip_code"] == parcel_address["zip_code"],
        "both_located": distance_metres.isNotNull(),
        "on_the_lot": F.exp(-distance_metres / 10),
        "on_the_block": F.exp(-distance_metres / 100),
    }


def with_pair_features(
    pairs: DataFrame, addresses: DataFrame, parcels: DataFrame, geocodes: DataFrame
) -> DataFrame:
    """Add numeric features to distinct (address_key, parcel_id) pairs, including those with unknown keys.

    A parcel can be listed under several addresses. Each is scored, and each feature takes its maximum value.
    """
    line = build_address_line(
        "street_num", "street_pre_directional", "street_name", "street_suffix"
    )
    mail_df = addresses.join(geocodes, KEY, "left").select(
        KEY, _address_struct(line).alias("mail")
    )
    parcel_df = materialize(
        parcels.select(
            "parcel_id", _address_struct(parcel_address_line()).alias("roll")
        ).distinct()
    )
    mail_address = F.col("mail")
    parcel_address = F.col("roll")
    features = {
        "parcel_known": parcel_address.isNotNull(),
        "listed_at_address": all_of(
            mail_address[part] == parcel_address[part] for part in ADDRESS_MATCH_RULE.on
        ),
        **_similarity_features(mail_address, parcel_address),
    }
    max_scores = (
        F.max(F.greatest(score.cast("double"), F.lit(0.0))).alias(name)
        for name, score in features.items()
    )
    return (
        skew_join(skew_join(pairs, mail_df, [KEY]), parcel_df, ["parcel_id"])
        .groupBy(KEY, "parcel_id")
        .agg(*max_scores)
    )


def score_reviews(
    reviews: DataFrame,
    addresses: DataFrame,
    parcels: DataFrame,
    geocodes: DataFrame,
    holdout_start: date,
) -> PredictionResult:
    """Score every reviewed pair, training only on the decisions for pairs queued before `holdout_start`."""
    join_keys = [KEY, "parcel_id"]
    features_df = with_pair_features(
        reviews.select(*join_keys).distinct(), addresses, parcels, geocodes
    )
    df = materialize(
        skew_join(reviews, features_df, join_keys).withColumn(
            "held_out", F.col("queued_on") >= holdout_start
        )
    )
    train_df = df.where(~F.col("held_out") & F.isnotnull("is_match"))
    probability = fit_logistic_regression(
        train_df, features_df.drop(*join_keys).columns, "is_match"
    )
    scored = df.withColumn("match_score", F.round(probability, 6))
    return PredictionResult(
        scored.select("review_id", *join_keys, "held_out", "match_score"),
        {
            "area_under_roc": area_under_roc(
                scored.where("held_out"), "is_match", "match_score"
            )
        },
    )
