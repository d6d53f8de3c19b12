"""Link addresses to parcels after parsing both sides with the trained parser.

Only number, direction and name are compared, so '12A', '12 1/2' and '12-14' all match the parcel at number 12.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.address import is_street_address, normalize_address_line
from platbook.models.address_parser import ADDRESS_PARTS, AddressParser
from platbook.models.fitting import PredictionResult
from platbook.operators.linkage import deduplicate_by_match_key
from platbook.operators.ranking import first_per_group
from platbook.operators.similarity import find_typo_pairs
from platbook.operators.skew import skew_join, salted_join
from platbook.schemas import KEY
from platbook.sources.scratch import materialize
from platbook.transforms.linking import (
    ADDRESS_MATCH_RULE,
    build_address_lines,
    parcel_address_line,
)
from platbook.transforms.sales import current_sales

# A street name is corrected to one a single typo away that is this many times more frequent in the feed.
CORRECTION_ODDS = 10


def link_mail_addresses(
    parser: AddressParser, addresses: DataFrame, parcels: DataFrame, city: str
) -> DataFrame:
    """Return each street address in the city with its parts and the lowest matching parcel_id, or null."""
    mail_lines = materialize(build_address_lines(addresses, city))
    parcel_lines = _parcel_lines(parcels)
    parsed = parser.parse(mail_lines.select("line").union(parcel_lines.select("line")))
    return _link_to_parcels(mail_lines, KEY, parcel_lines, parsed).select(
        KEY, *ADDRESS_PARTS, "parcel_id"
    )


def link_sale_addresses(
    parser: AddressParser, sales: DataFrame, parcels: DataFrame, snapshots: DataFrame
) -> PredictionResult:
    """Return one row per current sale, with its parsed address and parcel. Without address text the parts are ''.

    Street names on both sides are corrected against the address feed and flagged as `respelt`. The sales' own
    street fields and parcel ids are used only for evaluation.
    """
    sale_lines = current_sales(
        sales, "parcel_id", "address", "street_number", "street_name"
    )
    sale_lines = materialize(
        sale_lines.toDF(
            "sale_id", "given_parcel_id", "line", "given_number", "given_name"
        )
    )
    parcel_lines = _parcel_lines(parcels)
    parsed = materialize(
        _correct_street_names(
            parser.parse(sale_lines.select("line").union(parcel_lines.select("line"))),
            snapshots,
        )
    )
    linked = _link_to_parcels(sale_lines, "sale_id", parcel_lines, parsed).fillna(
        False, "respelt"
    )

    checks = {
        "same_house_number": F.col("house_number")
        == F.regexp_extract("given_number", "[0-9]+", 0),
        "same_street_name": F.col("street_name").contains(
            normalize_address_line(F.col("given_name"))
        ),
        "linked": F.isnotnull("parcel_id"),
        "linked_to_given_parcel": F.col("parcel_id") == F.col("given_parcel_id"),
    }
    pass_rates = (
        F.avg(condition.cast("int")).alias(name) for name, condition in checks.items()
    )
    return PredictionResult(
        linked.select(
            "sale_id",
            F.col("line").alias("address"),
            *ADDRESS_PARTS,
            "confidence",
            "respelt",
            "parcel_id"
        ),
        linked.where(F.isnotnull("confidence")).agg(*pass_rates).first().asDict(),
    )


def _parcel_lines(parcels: DataFrame) -> DataFrame:
    return parcels.select("parcel_id", parcel_address_line().alias("line"))


def _link_to_parcels(
    df: DataFrame, key: str, parcel_lines: DataFrame, parsed: DataFrame
) -> DataFrame:
    min_parcel_ids = parcel_lines.groupBy("line").agg(
        F.min("parcel_id").alias("parcel_id")
    )
    parcel_lookup = deduplicate_by_match_key(
        min_parcel_ids.join(parsed, "line"), ADDRESS_MATCH_RULE, ["parcel_id"]
    ).select(*ADDRESS_MATCH_RULE.on, "parcel_id")
    linked_lines = skew_join(parsed, parcel_lookup, ADDRESS_MATCH_RULE.on)
    return materialize(
        salted_join(df, linked_lines, ["line"], [key]).fillna("", ADDRESS_PARTS)
    )


def _correct_street_names(parsed: DataFrame, snapshots: DataFrame) -> DataFrame:
    raw_counts = snapshots.where(is_street_address()).groupBy("street_name").count()
    by_street = raw_counts.groupBy(
        normalize_address_line(F.col("street_name")).alias("street_name")
    )
    street_counts = materialize(by_street.agg(F.sum("count").alias("uses"))).where(
        F.col("street_name") != ""
    )
    known_streets = street_counts.toDF("known_name", "known_uses")
    parsed_streets = parsed.where(F.col("street_name") != "")
    typo_pairs = find_typo_pairs(
        parsed_streets, known_streets, "street_name", "known_name"
    ).join(known_streets, "known_name")
    candidates = typo_pairs.join(street_counts, "street_name", "left").where(
        F.col("known_uses") >= CORRECTION_ODDS * F.coalesce("uses", F.lit(0))
    )
    corrections = first_per_group(
        candidates, ["street_name"], [F.desc("known_uses"), "known_name"]
    )
    return (
        skew_join(
            parsed, corrections.select("street_name", "known_name"), ["street_name"]
        )
        .withColumns(
            {
                "street_name": F.coalesce("known_name", "street_name"),
                "respelt": F.isnotnull("known_name"),
            }
        )
        .drop("known_name")
    )
