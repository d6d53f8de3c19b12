"""Queries on sales, prices and ownership, and how they relate to vacancy."""

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs.publish import publish_parcels, rebuild_master
from platbook.plans.common import (
    CITY,
    load_address_parcels,
    build_offline_resolver,
    load_parcel_vacancy,
)
from platbook.sources.folder import DataFolder
from platbook.sources.warehouse import Warehouse
from platbook.transforms import estimates, ownership, sale_vacancy, sales


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale."""
    return sales.current_sales(DataFolder(spark, data_dir).read("property_sales"))


def sale_parcel_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sale to the parcel roll, falling back to its address if the parcel ID is missing or unknown."""
    data = DataFolder(spark, data_dir)
    return sales.sale_parcel_repair(data.read("property_sales"), data.read("parcels"))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each market sale with the previous market sale of the same parcel."""
    return sales.repeat_sales(DataFolder(spark, data_dir).read("property_sales"))


def neighborhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate market sale count, volume and median price by neighborhood and year."""
    return sales.neighborhood_prices(DataFolder(spark, data_dir).read("property_sales"))


def sale_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles by property class and year."""
    return estimates.sale_price_quantiles(
        DataFolder(spark, data_dir).read("property_sales")
    )


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market sale, find the five nearest market sales from the preceding year."""
    return sales.comparable_sales(DataFolder(spark, data_dir).read("property_sales"))


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges of continuous ownership for each parcel."""
    return ownership.ownership_periods(
        DataFolder(spark, data_dir).read("property_sales")
    )


def title_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's position in its parcel's chain of title, and identify breaks in the chain."""
    return ownership.title_chains(DataFolder(spark, data_dir).read("property_sales"))


def parcel_assemblages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of parcels linked by shared deeds."""
    return ownership.parcel_assemblages(
        DataFolder(spark, data_dir).read("property_sales")
    )


def vacancy_at_sale(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Return each parcel's vacancy status as of its sale date."""
    data = DataFolder(spark, data_dir)
    links_df = load_address_parcels(data, city)
    return sale_vacancy.vacancy_at_sale(
        data.read("property_sales"), data.read("address_snapshots"), links_df
    )


def reoccupancy_after_sale(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Compute the time to reoccupancy for parcels sold while vacant."""
    data = DataFolder(spark, data_dir)
    return sale_vacancy.reoccupancy_after_sale(
        data.read("property_sales"), load_parcel_vacancy(data, city)
    )


def vacancy_near_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and vacant addresses within 100 metres of each sale, as of the sale date."""
    data = DataFolder(spark, data_dir)
    snapshots_df = data.read("address_snapshots")
    geocodes_df = data.read("geocodes")
    return sale_vacancy.vacancy_near_sales(
        data.read("property_sales"), snapshots_df, geocodes_df
    )


def owners_of_vacant_parcels(
    spark: SparkSession, data_dir: str, city: str = CITY
) -> DataFrame:
    """Return the top 100 owners by vacant parcel count for each quarter."""
    data = DataFolder(spark, data_dir)
    return sale_vacancy.owners_of_vacant_parcels(
        data.read("property_sales"), load_parcel_vacancy(data, city)
    )


def address_master(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Publish and return the address master table: latest vacancy status, location, parcel and last sale."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    rebuild_master(
        warehouse,
        warehouse.inputs.read("parcels"),
        city,
        build_offline_resolver(warehouse.inputs),
    )
    return warehouse.address_master.read()


def parcel_master(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    city: str = CITY,
) -> DataFrame:
    """Publish and return the parcel master table: owner, last sale, address count and vacancy start date."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    publish_parcels(warehouse, warehouse.inputs.read("parcels"), city)
    return warehouse.parcel_master.read()
