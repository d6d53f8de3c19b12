"""Queries that link the city's mailing addresses to parcels, then refine and validate those links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.jobs.ingest import merge_snapshots
from platbook.jobs.publish import rebuild_links
from platbook.jobs.report import report
from platbook.models.address_parser import AddressParser
from platbook.models.parsed_links import link_mail_addresses
from platbook.plans.common import CITY, load_address_parcels, address_table
from platbook.sources.folder import DataFolder
from platbook.sources.inbox import TableInbox
from platbook.sources.scratch import materialize
from platbook.sources.warehouse import Warehouse
from platbook.transforms import linking, relinking
from platbook.transforms.addresses import unique_addresses


def _refresh_parcel_links(warehouse: Warehouse, city: str) -> DataFrame:
    addresses_df = unique_addresses(warehouse.address_snapshots.read())
    rebuild_links(warehouse, addresses_df, warehouse.inputs.read("parcels"), city)
    return warehouse.parcel_links.read()


def address_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize parcel addresses into house number, direction, street name and street type."""
    return linking.standardize_parcels(DataFolder(spark, data_dir).read("parcels"))


def parcel_link(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Rebuild and return the link table: matches, unmatched addresses and unmatched parcels."""
    return _refresh_parcel_links(Warehouse(spark, data_dir, warehouse_dir), city)


def parcel_link_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Merge the address deliveries, refresh the link table, and return the addresses whose link changed."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    links_table = warehouse.parcel_links
    old_links_df = (
        load_address_parcels(warehouse.inputs, city)
        if links_table.is_empty()
        else links_table.read()
    )
    merge_snapshots(warehouse, TableInbox(warehouse.inputs))
    return linking.find_link_changes(
        old_links_df, _refresh_parcel_links(warehouse, city)
    )


def parcel_link_summary(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Count linked addresses and parcels, and break down unmatched addresses by reason."""
    data = DataFolder(spark, data_dir)
    parcels_df = data.read("parcels")
    return linking.summarize_links(
        linking.build_link_table(address_table(data), parcels_df, city), parcels_df
    )


def link_ambiguity(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Return the addresses whose link was chosen from multiple candidate parcels."""
    data = DataFolder(spark, data_dir)
    return linking.link_ambiguity(address_table(data), data.read("parcels"), city)


def link_distance_check(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Check whether each linked address's geocode is near its parcel."""
    data = DataFolder(spark, data_dir)
    return linking.link_distance_check(
        load_address_parcels(data, city), data.read("parcels"), data.read("geocodes")
    )


def link_review_sample(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Sample matched and unmatched addresses from every zip code for manual review."""
    return linking.sample_for_review(
        materialize(load_address_parcels(DataFolder(spark, data_dir), city))
    )


def link_by_spelling(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Link unmatched addresses to parcels by fuzzy matching on street name."""
    data = DataFolder(spark, data_dir)
    return relinking.link_by_spelling(
        load_address_parcels(data, city), data.read("parcels")
    )


def link_by_nearest_number(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Link unmatched addresses, such as a second entrance, to the parcel with the nearest house number."""
    data = DataFolder(spark, data_dir)
    return relinking.link_by_nearest_number(
        load_address_parcels(data, city), data.read("parcels")
    )


def link_by_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link geocodes to parcels with a point-in-polygon join."""
    data = DataFolder(spark, data_dir)
    return relinking.link_by_outline(data.read("geocodes"), data.read("parcels"))


def link_by_parser(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Parse addresses with the trained parser and link them to parcels, tolerating fractions, letters and units."""
    data = DataFolder(spark, data_dir)
    parcels_df = data.read("parcels")
    links_df = link_mail_addresses(
        AddressParser.train(data.read("address_labels")),
        address_table(data),
        parcels_df,
        city,
    )
    total, matched = links_df.agg(F.count("*"), F.count("parcel_id")).first()
    unmatched_parcels = (
        parcels_df.select("parcel_id")
        .subtract(links_df.select("parcel_id").distinct())
        .count()
    )
    report(
        "Addresses matched",
        matched,
        unmatched_addresses=total - matched,
        unmatched_parcels=unmatched_parcels,
    )
    return links_df


def link_cascade(
    spark: SparkSession, data_dir: str, city: str = CITY, use_parser: bool = False
) -> DataFrame:
    """Return the best parcel for each address across all linking methods, with the method that matched."""
    data = DataFolder(spark, data_dir)
    parsed_df = link_by_parser(spark, data_dir, city) if use_parser else None
    return relinking.link_cascade(
        load_address_parcels(data, city),
        data.read("parcels"),
        data.read("geocodes"),
        parsed_df,
    )


def street_name_variants(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Map street names found only in the parcel roll to their likely mailing address spellings."""
    data = DataFolder(spark, data_dir)
    return relinking.street_name_variants(
        address_table(data), data.read("parcels"), city
    )
