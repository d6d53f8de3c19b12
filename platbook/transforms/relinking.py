"""Fallback matching by spelling, house number and location for addresses with no exact parcel match.

`links` is always the result of `linking.link_addresses_to_parcels`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.address import (
    STANDARD_PARTS,
    build_address_line,
    house_number_value,
)
from platbook.functions.geo import has_valid_point, is_valid_polygon
from platbook.functions.text import normalize_whitespace
from platbook.operators.polygons import join_points_to_polygons
from platbook.operators.ranking import first_per_group
from platbook.operators.similarity import edit_distance_join, trigram_join
from platbook.operators.skew import skew_join, salted_join, with_group_aggregates
from platbook.schemas import KEY
from platbook.sources.frames import union_all
from platbook.sources.scratch import materialize
from platbook.transforms.linking import (
    ADDRESS_MATCH_RULE,
    get_matched_pairs,
    standardize_addresses,
    standardize_parcels,
    standardize,
    with_parcel_id,
)

# Matches a house number with a letter, "1/2" or range suffix.
_SUFFIXED_NUMBER_PATTERN = "^([0-9]+)(?:-?[A-Z]|[ -]1/2|-[0-9]+) "


def _get_unmatched_addresses(links: DataFrame) -> DataFrame:
    return materialize(links.where(F.isnull("parcel_id")).drop("parcel_id")).where(
        ADDRESS_MATCH_RULE.is_complete()
    )


def link_by_base_number(links: DataFrame, parcels: DataFrame) -> DataFrame:
    """Retry the match without the house number's letter, fraction or range suffix: '12A' and '12 1/2' become '12'."""
    address_line = F.regexp_replace(
        normalize_whitespace(build_address_line(*STANDARD_PARTS)),
        _SUFFIXED_NUMBER_PATTERN,
        "$1 ",
    )
    return get_matched_pairs(
        with_parcel_id(
            standardize(links.where(F.isnull("parcel_id")), address_line, KEY), parcels
        )
    )


def link_by_spelling(
    links: DataFrame, parcels: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy match street names by lowest edit distance, blocking on house number, direction and zip code."""
    blocking_keys = ["house_number", "direction", "zip_code"]
    address_street = "address_street_name"
    parcel_street = "parcel_street_name"
    unmatched = _get_unmatched_addresses(links).withColumnRenamed(
        "street_name", address_street
    )
    lookup_keys = unmatched.select(*blocking_keys, address_street).distinct()
    parcel_lookup = (
        standardize_parcels(parcels, "zip_code")
        .where(F.col("street_name") != "")
        .groupBy(*blocking_keys, F.col("street_name").alias(parcel_street))
        .agg(F.min("parcel_id").alias("parcel_id"))
    )
    candidates = edit_distance_join(
        lookup_keys,
        parcel_lookup,
        blocking_keys,
        address_street,
        parcel_street,
        max_edits,
    )
    best_matches = first_per_group(
        candidates, lookup_keys.columns, ["edits", "parcel_id", parcel_street]
    )
    score = 1 - F.col("edits") / F.greatest(
        F.length(address_street), F.length(parcel_street)
    )
    return skew_join(unmatched, best_matches, lookup_keys.columns, "inner").select(
        KEY,
        "parcel_id",
        address_street,
        parcel_street,
        "edits",
        score.alias("match_score"),
    )


def link_by_nearest_number(
    links: DataFrame, parcels: DataFrame, max_gap: int = 10
) -> DataFrame:
    """Match the nearest house number on the same side of the street by joining on each number within `max_gap`."""
    join_keys = ["direction", "street_name", "parcel_number"]
    house_number = house_number_value(F.col("house_number"))
    parcel_lookup = (
        standardize_parcels(parcels)
        .groupBy("direction", "street_name", house_number.alias("parcel_number"))
        .agg(F.min("parcel_id").alias("parcel_id"))
    )
    even_offsets = F.lit([gap for gap in range(-max_gap, max_gap + 1) if gap % 2 == 0])
    candidates = (
        _get_unmatched_addresses(links)
        .select(
            KEY,
            "direction",
            "street_name",
            house_number.alias("address_number"),
            F.explode(even_offsets).alias("gap"),
        )
        .withColumn("parcel_number", F.col("address_number") + F.col("gap"))
    )
    nearest = first_per_group(
        skew_join(candidates, parcel_lookup, join_keys, "inner"),
        [KEY],
        [F.abs("gap"), "gap"],
    )
    return nearest.select(KEY, "parcel_id", "address_number", "parcel_number")


def link_by_outline(geocodes: DataFrame, parcels: DataFrame) -> DataFrame:
    """For each geocode, return the count and minimum id of the parcels whose outline contains it.

    Units in a building share an outline and their addresses share a point, so both are deduplicated
    before the point-in-polygon join.
    """
    point_cols = ["longitude", "latitude"]
    parcel_shapes = parcels.where(is_valid_polygon(F.col("outline"))).select(
        "parcel_id",
        "outline",
        F.unhex(F.sha2(F.to_json("outline"), 256)).alias("shape"),
    )
    parcel_shapes = materialize(parcel_shapes)
    valid_geocodes = geocodes.where(has_valid_point()).select(KEY, *point_cols)
    shapes = parcel_shapes.select("shape", "outline").dropDuplicates(["shape"])
    shape_matches = materialize(
        join_points_to_polygons(
            valid_geocodes.select(*point_cols).distinct(),
            shapes,
            *point_cols,
            "outline"
        )
    )

    parcel_matches = salted_join(
        shape_matches,
        materialize(_count_parcels_per_shape(parcel_shapes)),
        ["shape"],
        point_cols,
        "inner",
    )
    is_main = F.col("shape") == F.col("main_shape")
    main_matches = shape_matches.withColumnRenamed("shape", "main_shape")
    outside_main = skew_join(
        parcel_matches.where(~is_main), main_matches, main_matches.columns, "left_anti"
    )
    deduplicated = (
        parcel_matches.where(is_main)
        .drop("shape")
        .unionByName(outside_main.drop("shape").distinct())
    )
    totals = deduplicated.groupBy(*point_cols).agg(
        F.min("parcel_id").alias("parcel_id"), F.sum("parcels").alias("parcels")
    )
    return (
        salted_join(valid_geocodes, totals, point_cols, [KEY])
        .drop(*point_cols)
        .fillna(0, ["parcels"])
    )


def _count_parcels_per_shape(parcel_shapes: DataFrame) -> DataFrame:
    """Group each shape's parcels and return the parcel count and minimum parcel id per group.

    A parcel may have several outlines but must be counted only once per point. It is counted under its
    `main_shape`, the one shared by the most parcels, and under another shape only for points outside the main
    one. As a result, only parcels with three or more outlines need a separate group.
    """
    pairs = parcel_shapes.select("parcel_id", "shape").distinct()
    with_counts = materialize(
        with_group_aggregates(
            pairs, ["shape"], "parcel_id", [F.count("*").alias("sharers")]
        )
    )
    parcel_aggs = [
        F.max(F.struct("sharers", "shape"))["shape"].alias("main_shape"),
        F.count("*").alias("shapes"),
    ]
    separate_group_key = F.when(
        (F.col("shapes") > 2) & (F.col("shape") != F.col("main_shape")),
        F.col("parcel_id"),
    )
    return (
        with_group_aggregates(with_counts, ["parcel_id"], "shape", parcel_aggs)
        .groupBy("shape", "main_shape", separate_group_key.alias("apart"))
        .agg(F.min("parcel_id").alias("parcel_id"), F.count("*").alias("parcels"))
        .drop("apart")
    )


def link_cascade(
    links: DataFrame,
    parcels: DataFrame,
    geocodes: DataFrame,
    parsed_links: DataFrame | None = None,
) -> DataFrame:
    """Link each address to one parcel using the highest-priority link_method that finds a match.

    The priority order is exact address, base house number, the trained parser's links (if provided), spelling,
    and nearest house number. Outline matching comes last because many geocodes are only interpolated.
    """
    links = materialize(links)
    unmatched_geocodes = geocodes.join(
        links.where(F.isnull("parcel_id")), KEY, "left_semi"
    )
    matches_by_method = {
        "address": get_matched_pairs(links),
        "base_number": link_by_base_number(links, parcels),
        **({} if parsed_links is None else {"parser": get_matched_pairs(parsed_links)}),
        "spelling": link_by_spelling(links, parcels),
        "nearest_number": link_by_nearest_number(links, parcels),
        "outline": get_matched_pairs(link_by_outline(unmatched_geocodes, parcels)),
        "none": links.where(F.isnull("parcel_id")),
    }
    candidates = union_all(
        matches.select(
            KEY,
            "parcel_id",
            F.lit(method).alias("link_method"),
            F.lit(priority).alias("preference"),
        )
        for priority, (method, matches) in enumerate(matches_by_method.items())
    )
    return first_per_group(candidates, [KEY], ["preference"]).drop("preference")


def street_name_variants(
    addresses: DataFrame, parcels: DataFrame, city: str, threshold: float = 0.5
) -> DataFrame:
    """Match street names found only in the parcel roll to mailing street names by trigram similarity."""
    occurrences = standardize_addresses(addresses, city).select(
        "street_name", F.lit(True).alias("known")
    )
    occurrences = occurrences.union(
        standardize_parcels(parcels).select("street_name", F.lit(False))
    )
    names = materialize(
        occurrences.groupBy("street_name").agg(F.max("known").alias("known"))
    )
    names = names.where(F.col("street_name") != "")
    parcel_only_names = names.where(~F.col("known")).select(
        F.col("street_name").alias("parcel_street_name")
    )
    address_names = names.where("known").select(
        F.col("street_name").alias("address_street_name")
    )
    return trigram_join(
        parcel_only_names,
        address_names,
        "parcel_street_name",
        "address_street_name",
        threshold,
    )
