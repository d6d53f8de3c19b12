"""Deduplicate quarterly address snapshots and build each address's history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.logic import all_of
from platbook.functions.text import clean_columns
from platbook.operators import history
from platbook.operators.graph import links_by_shared_value, with_clusters
from platbook.operators.skew import null_safe_skew_join
from platbook.schemas import (
    ADDRESS_FIELDS,
    CARRIED_COLUMNS,
    KEY,
    PERIOD,
    STATE_COLUMNS,
    STATES,
)
from platbook.sources.scratch import materialize

STATE_TRACKING = history.HistorySpec(
    [KEY], STATE_COLUMNS, [*ADDRESS_FIELDS, *CARRIED_COLUMNS]
)
STATE_ONLY_TRACKING = history.HistorySpec([KEY], STATE_COLUMNS)

BUILDING_FIELDS = (
    "zip_code",
    "street_num",
    "street_pre_directional",
    "street_name",
    "street_post_directional",
    "street_suffix",
)
UNIT_FIELDS = ("secondary_unit_designator", "secondary_unit_number")


def is_vacant() -> Column:
    """Return whether the vacancy indicator is exactly 'Y'. The result is never null."""
    return F.col("address_vacancy_indicator").eqNullSafe("Y")


def drop_null_keys(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull(KEY))


def unique_addresses(snapshots: DataFrame) -> DataFrame:
    """Return one row per key, including the null key, with its first and last date and each field's minimum.

    Fields are aggregated independently, so they can come from different rows. `find_address_drift` shows where.
    """
    return history.collapse_entities(snapshots, [KEY], ADDRESS_FIELDS)


def addresses_with_vacancy(
    snapshots: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS
) -> DataFrame:
    """Like `unique_addresses` for `fields`, plus vacant_now: whether any row in the key's latest quarter is vacant."""
    return combine_addresses(snapshots.withColumn("vacant_now", is_vacant()), fields)


def combine_addresses(
    parts: DataFrame, fields: Sequence[str] = ADDRESS_FIELDS
) -> DataFrame:
    """Merge partial results of `addresses_with_vacancy`. Their order does not matter."""
    return history.collapse_entities(parts, [KEY], fields, latest=["vacant_now"])


def upsert_addresses(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming snapshot rows into the address table. Addresses are never deleted."""
    return unique_addresses(existing.unionByName(incoming.select(*existing.columns)))


def with_change_type(addresses: DataFrame, previous: DataFrame) -> DataFrame:
    """Mark each address as inserted, updated or unchanged, compared with a previous version of the table."""
    content = F.struct(*PERIOD, *ADDRESS_FIELDS)
    joined = null_safe_skew_join(
        addresses, previous.select(KEY, content.alias("before")), [KEY]
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != content, "updated")
        .otherwise("unchanged")
    )
    return joined.withColumn("change_type", change_type).drop("before")


def state_history(snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: one row per address and run of quarters with unchanged state columns."""
    return history.collapse_runs(snapshots, STATE_TRACKING).select(*STATES.names)


def state_as_of(snapshots: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return each address's state as of the given dates, including dates in a missing quarter that a run spans."""
    runs = history.collapse_runs(drop_null_keys(snapshots), STATE_ONLY_TRACKING)
    return history.get_runs_as_of(runs, STATE_ONLY_TRACKING, as_of_dates).select(
        KEY, "as_of", *PERIOD, *STATE_COLUMNS
    )


def state_change_log(snapshots: DataFrame) -> DataFrame:
    """Return one row per change to an address's state column. Conflicts resolve to the vendor's latest update."""
    changes = history.build_change_log(
        drop_null_keys(snapshots), STATE_ONLY_TRACKING, edited="update_date"
    )
    return changes.select(
        KEY,
        "start_date",
        "column_name",
        "previous_start_date",
        "old_value",
        "new_value",
    )


def presence_gaps(snapshots: DataFrame) -> DataFrame:
    """Find addresses that disappeared from deliveries and reappeared. The state history does not show these gaps."""
    return history.find_presence_gaps(snapshots, [KEY])


def find_address_drift(snapshots: DataFrame) -> DataFrame:
    """Find address fields with multiple distinct values for one key, with their minimum and latest values."""
    last_seen = F.max("start_date").alias("start_date")
    variants = drop_null_keys(snapshots).groupBy(KEY, *ADDRESS_FIELDS).agg(last_seen)
    values = variants.unpivot(
        [KEY, "start_date"], list(ADDRESS_FIELDS), "field_name", "value"
    ).dropna()
    newest_first = F.struct(-F.unix_date("start_date"), "value")
    return (
        values.groupBy(KEY, "field_name", "value")
        .agg(last_seen)
        .groupBy(KEY, "field_name")
        .agg(
            F.count("*").alias("variants"),
            F.min("value").alias("least_value"),
            F.min(newest_first)["value"].alias("latest_value"),
        )
        .where(F.col("variants") > 1)
    )


def build_identity_clusters(snapshots: DataFrame) -> DataFrame:
    """Cluster keys into connected components, linking keys that ever referred to the same building and unit."""
    match_columns = [*BUILDING_FIELDS, *UNIT_FIELDS]
    variants = materialize(
        drop_null_keys(snapshots)
        .select(KEY, *match_columns)
        .distinct()
        .select(KEY, *clean_columns(*match_columns))
    )
    matchable = variants.where(
        all_of(F.col(name) != "" for name in ("street_num", "street_name", "zip_code"))
    )
    edges = links_by_shared_value(matchable, KEY, match_columns)
    return with_clusters(
        variants.select(KEY).distinct(), KEY, edges, "cluster_key", "cluster_size"
    )
