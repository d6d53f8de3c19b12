"""Link mail addresses to parcels by standardized address, and audit the resulting links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.address import (
    build_address_line,
    is_in_city,
    split_address_line,
)
from platbook.functions.geo import has_valid_point
from platbook.functions.text import has_text
from platbook.operators.linkage import (
    MatchRule,
    Side,
    deduplicate_by_match_key,
    link_records,
)
from platbook.operators.proximity import with_nearest_distance
from platbook.operators.ranking import top_n_per_group
from platbook.operators.skew import skew_join, null_safe_skew_join
from platbook.schemas import KEY, LINKS
from platbook.sources.scratch import materialize
from platbook.transforms.addresses import drop_null_keys
from platbook.transforms.geocoding import filter_street_addresses

# Street type is excluded from the match key because it is often missing from the parcel roll.
ADDRESS_MATCH_RULE = MatchRule(
    on=("house_number", "direction", "street_name"),
    required=("house_number", "street_name"),
)


def standardize(df: DataFrame, line: Column, *keep_columns: str) -> DataFrame:
    """Return `keep_columns` and the standardized address components for each row with a non-blank line."""
    return df.where(has_text(line)).select(*keep_columns, *split_address_line(line))


def parcel_address_line() -> Column:
    return build_address_line(
        F.col("street_number").cast("string"), "street_prefix", "street_name"
    )


def standardize_parcels(parcels: DataFrame, *keep_columns: str) -> DataFrame:
    return standardize(parcels, parcel_address_line(), "parcel_id", *keep_columns)


def build_address_lines(
    addresses: DataFrame, city: str, *keep_columns: str
) -> DataFrame:
    """Build a `line` for each street address in the city. It omits the unit, so a building's units share a parcel."""
    line = build_address_line(
        "street_num", "street_pre_directional", "street_name", "street_suffix"
    )
    return (
        filter_street_addresses(addresses)
        .where(is_in_city(city) & has_text(line))
        .select(KEY, *keep_columns, line.alias("line"))
    )


def standardize_addresses(
    addresses: DataFrame, city: str, *keep_columns: str
) -> DataFrame:
    return build_address_lines(addresses, city, *keep_columns).select(
        KEY, *keep_columns, *split_address_line(F.col("line"))
    )


def with_parcel_id(standardized: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add the lowest parcel_id that matches each row's standardized address, or null if none does."""
    parcel_lookup = deduplicate_by_match_key(
        standardize_parcels(parcels), ADDRESS_MATCH_RULE, ["parcel_id"]
    )
    # Force a sort-merge join: both sides grow with the city, but Spark would broadcast one based on compressed size.
    return skew_join(
        standardized,
        parcel_lookup.select(*ADDRESS_MATCH_RULE.on, "parcel_id").hint("merge"),
        ADDRESS_MATCH_RULE.on,
    )


def link_addresses_to_parcels(
    addresses: DataFrame, parcels: DataFrame, city: str
) -> DataFrame:
    """Return the link table's address side: key, zip_code, address components and parcel_id (null if unmatched)."""
    return with_parcel_id(standardize_addresses(addresses, city, "zip_code"), parcels)


def get_matched_pairs(links: DataFrame) -> DataFrame:
    """Return the matched (address_key, parcel_id) pairs from `link_addresses_to_parcels` or `build_link_table`."""
    return links.select(KEY, "parcel_id").where(
        F.isnotnull(KEY) & F.isnotnull("parcel_id")
    )


def build_link_table(addresses: DataFrame, parcels: DataFrame, city: str) -> DataFrame:
    """Return every street address in the city with its matched parcel, if any, plus every unmatched parcel."""
    address_side = Side(standardize_addresses(addresses, city), KEY, "address_")
    parcel_side = Side(standardize_parcels(parcels), "parcel_id", "parcel_")
    return link_records(address_side, parcel_side, ADDRESS_MATCH_RULE).select(
        *LINKS.names
    )


def link_outcome_conditions() -> dict[str, Column]:
    """Return a condition for each of the three match outcomes in the link table."""
    return {
        "matched": F.isnotnull("match_score"),
        "unmatched_addresses": F.isnull("parcel_id"),
        "unmatched_parcels": F.isnull(KEY),
    }


def summarize_links(links: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return a single row with counts of each match outcome and of unmatched addresses by reason."""
    join_keys = ["street_name", "house_number"]
    outcomes = link_outcome_conditions()
    unmatched_keys = [
        F.when(outcomes["unmatched_addresses"], F.col(f"address_{field}")).alias(field)
        for field in join_keys
    ]
    counts = links.groupBy(
        *unmatched_keys,
        *(condition.alias(name) for name, condition in outcomes.items()),
    ).count()

    parcel_addresses = standardize_parcels(parcels).select(*join_keys).distinct()
    parcel_streets = parcel_addresses.select("street_name").distinct()
    counts = skew_join(
        counts, parcel_addresses.withColumn("known_door", F.lit(True)), join_keys
    )
    counts = skew_join(
        counts, parcel_streets.withColumn("known_street", F.lit(True)), ["street_name"]
    )
    reason = (
        F.when(~F.col("unmatched_addresses"), None)
        .when(~ADDRESS_MATCH_RULE.is_complete(), "incomplete")
        .when(F.isnull("known_street"), "unknown_street")
        .when(F.isnull("known_door"), "unknown_number")
        .otherwise("other_direction")
    )
    conditions = {name: F.col(name) for name in outcomes}
    conditions |= {
        name: reason == name
        for name in (
            "incomplete",
            "unknown_street",
            "unknown_number",
            "other_direction",
        )
    }
    totals = counts.agg(
        *(
            F.sum(F.when(condition, F.col("count"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return totals.fillna(0)


def find_link_changes(old_links: DataFrame, new_links: DataFrame) -> DataFrame:
    """Find addresses that were added to the link table, removed from it, or relinked to another parcel."""
    old = drop_null_keys(old_links).select(KEY, F.struct("parcel_id").alias("old"))
    new = drop_null_keys(new_links).select(KEY, F.struct("parcel_id").alias("new"))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("relinked")
    )
    return (
        old.join(new, KEY, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            KEY,
            change_type.alias("change_type"),
            F.col("old.parcel_id").alias("old_parcel_id"),
            F.col("new.parcel_id").alias("new_parcel_id"),
        )
    )


def link_ambiguity(addresses: DataFrame, parcels: DataFrame, city: str) -> DataFrame:
    """Find standardized addresses shared by multiple parcels, and count the mail addresses the tie-break affects."""
    match_keys = list(ADDRESS_MATCH_RULE.on)
    ambiguous = (
        standardize_parcels(parcels)
        .where(ADDRESS_MATCH_RULE.is_complete())
        .groupBy(*match_keys)
        .agg(
            F.count_distinct("parcel_id").alias("parcels"),
            F.min("parcel_id").alias("chosen_parcel_id"),
            F.count_distinct(F.nullif("street_type", F.lit(""))).alias("street_types"),
        )
        .where(F.col("parcels") > 1)
    )
    address_counts = (
        standardize_addresses(addresses, city)
        .groupBy(*match_keys)
        .agg(F.count("*").alias("addresses"))
    )
    return ambiguous.join(address_counts, match_keys, "left").fillna(0, ["addresses"])


def link_distance_check(
    links: DataFrame, parcels: DataFrame, geocodes: DataFrame, threshold_m: float = 100
) -> DataFrame:
    """Measure the distance from each linked address's geocode to the nearest centroid listed for its parcel."""
    linked = materialize(
        get_matched_pairs(links).join(
            geocodes.select(KEY, "longitude", "latitude"), KEY, "left"
        )
    )
    has_point = has_valid_point()
    distances = with_nearest_distance(
        linked.where(has_point), parcels.where(has_point), ["parcel_id"], "distance_m"
    )
    verdict = (
        F.when(F.isnull("distance_m"), "unknown")
        .when(F.col("distance_m") <= threshold_m, "near")
        .otherwise("far")
    )
    all_links = distances.unionByName(
        linked.where(~has_point), allowMissingColumns=True
    )
    return all_links.select(KEY, "parcel_id", "distance_m", verdict.alias("verdict"))


def sample_for_review(links: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample `link_addresses_to_parcels`, stratified by zip code and outcome. Hashing the key makes it deterministic."""
    strata_columns = ["zip_code", "matched"]
    population = links.select(
        KEY, "zip_code", F.isnotnull("parcel_id").alias("matched"), "parcel_id"
    )
    sample = top_n_per_group(
        population,
        strata_columns,
        [F.sha2(F.col(KEY).cast("string"), 256)],
        per_stratum,
    ).drop("rank")
    return null_safe_skew_join(
        sample,
        population.groupBy(*strata_columns).agg(F.count("*").alias("stratum_size")),
        strata_columns,
    )
