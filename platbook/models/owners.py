"""Entity resolution that maps name variants on deeds to people and organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.names import (
    given_name_first,
    is_organization,
    name_key,
    party_name,
)
from platbook.operators.graph import connected_components, links_by_shared_value
from platbook.operators.ranking import first_per_group
from platbook.operators.similarity import find_typo_pairs
from platbook.operators.skew import skew_join
from platbook.sources.scratch import materialize
from platbook.transforms.sales import SALE_ORDER_COLUMNS, PARCEL_KEY, current_sales

# A name is treated as a typo of an organization name this many times more frequent, even with no parcel in common.
MIN_FREQUENCY_RATIO = 10


def resolve_owners(sales: DataFrame) -> DataFrame:
    """Return one row per raw `name`, with its `owner` and that owner's spelling, deed mention and parcel counts.

    The most frequent spelling is the canonical name. parcels_held counts parcels where the owner is the last named buyer.
    """
    deeds = materialize(
        current_sales(sales, "parcel_id", "sale_date", "grantor", "grantee")
    )
    mentions = deeds.select(
        "parcel_id", F.explode(F.array("grantor", "grantee")).alias("name")
    )
    names = (
        mentions.groupBy("name")
        .agg(F.count("*").alias("mentions"))
        .join(_count_holdings(deeds), "name", "left")
    )
    names = names.withColumn("party", party_name(F.col("name"))).withColumn(
        "node", name_key(F.col("party"))
    )
    names = materialize(
        names.withColumn("is_firm", is_organization(F.col("party")))
    ).where(F.col("node") != "")

    node_parcels = skew_join(mentions.distinct(), names, ["name"], "inner").select(
        "node", "parcel_id"
    )
    persons = names.where(~F.col("is_firm")).select(
        "node", name_key(given_name_first(F.col("party"))).alias("spoken")
    )
    name_order_edges = links_by_shared_value(persons, "node", ["spoken"])
    components = connected_components(
        _link_misspellings(names, node_parcels.distinct()).unionByName(name_order_edges)
    )
    names = skew_join(names, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )
    return skew_join(names, _aggregate_owners(names), ["component"]).select(
        "name",
        "mentions",
        "owner",
        is_organization(F.col("owner")).alias("is_organization"),
        "owner_spellings",
        "owner_mentions",
        "parcels_held",
    )


def _count_holdings(deeds: DataFrame) -> DataFrame:
    """Count the parcels (`held`) for which each raw name is the last named buyer."""
    valid_deeds = deeds.where(F.trim("grantee") != "").dropna(
        subset=["parcel_id", "sale_date"]
    )
    latest_deeds = first_per_group(
        valid_deeds, PARCEL_KEY, [F.desc(column) for column in SALE_ORDER_COLUMNS]
    )
    return latest_deeds.groupBy(F.col("grantee").alias("name")).agg(
        F.count("*").alias("held")
    )


def _aggregate_owners(names: DataFrame) -> DataFrame:
    """Return the most frequent party name and the totals for each component."""
    parties = names.groupBy("component", "party").agg(
        F.count("*").alias("spellings"),
        F.sum("mentions").alias("mentions"),
        F.sum("held").alias("held"),
    )
    return parties.groupBy("component").agg(
        F.min(F.struct(-F.col("mentions"), "party"))["party"].alias("owner"),
        F.sum("spellings").alias("owner_spellings"),
        F.sum("mentions").alias("owner_mentions"),
        F.coalesce(F.sum("held"), F.lit(0)).alias("parcels_held"),
    )


def _link_misspellings(names: DataFrame, node_parcels: DataFrame) -> DataFrame:
    """Link each misspelt key (node) to the more frequent key (parent) that was most likely intended.

    Different people can have names one letter apart, so similarity alone isn't enough: the two must share a
    parcel, unless the parent is a far more frequent organization. Numbered organizations ('ELM 1 LLC',
    'ELM 2 LLC') stay separate. A key gets at most one parent, so a typo between two real names cannot merge them.
    """
    keys = names.groupBy("node").agg(
        F.sum("mentions").alias("uses"), F.max("is_firm").alias("is_firm")
    )
    parents = keys.toDF("parent", "parent_uses", "parent_is_firm")
    node_digits, parent_digits = (
        F.regexp_replace(key, "[^0-9]", "") for key in ("node", "parent")
    )
    is_more_frequent = F.struct("parent_uses", "parent") > F.struct("uses", "node")
    pairs = (
        find_typo_pairs(keys, parents, "node", "parent")
        .join(keys, "node")
        .join(parents, "parent")
    )
    pairs = materialize(pairs.where(is_more_frequent & (node_digits == parent_digits)))

    is_dominant_org = F.col("parent_is_firm") & (
        F.col("parent_uses") >= MIN_FREQUENCY_RATIO * F.col("uses")
    )
    pair_parcels = skew_join(
        node_parcels, pairs.where(~is_dominant_org), ["node"], "inner"
    )
    shared_parcel_pairs = skew_join(
        pair_parcels,
        node_parcels.toDF("parent", "parcel_id"),
        ["parent", "parcel_id"],
        "left_semi",
    )
    valid_pairs = pairs.where(is_dominant_org).unionByName(
        shared_parcel_pairs.drop("parcel_id")
    )
    return first_per_group(
        valid_pairs, ["node"], [F.desc("parent_uses"), "parent"]
    ).select("node", "parent")
