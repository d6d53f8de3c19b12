"""Queries on the location and duration of address vacancies."""

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs.history import extend_vacancy_sketches
from platbook.plans.common import CITY, load_parcel_vacancy
from platbook.sources.folder import DataFolder
from platbook.sources.warehouse import Warehouse
from platbook.transforms import estimates, vacancy


def vacancy_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly vacancy rates by zip code, by county and overall."""
    return vacancy.vacancy_rates(DataFolder(spark, data_dir).read("address_snapshots"))


def vacancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods of continuous vacancy for each address."""
    return vacancy.vacancy_spells(DataFolder(spark, data_dir).read("address_snapshots"))


def vacancy_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival curve: the share of vacancies lasting longer than each number of quarters."""
    return vacancy.vacancy_survival(vacancy_spells(spark, data_dir))


def vacancy_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses that were vacated, reoccupied, added or removed in each delivery."""
    return vacancy.vacancy_transitions(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def building_vacancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and vacant units in each multi-unit building by quarter."""
    return vacancy.building_vacancy(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def parcel_vacancy(spark: SparkSession, data_dir: str, city: str = CITY) -> DataFrame:
    """Classify each parcel as vacant, partly vacant or occupied in each quarter."""
    return load_parcel_vacancy(DataFolder(spark, data_dir), city)


def route_vacant_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive vacant stops along carrier routes."""
    return vacancy.route_vacant_stretches(
        DataFolder(spark, data_dir).read("address_snapshots")
    )


def vacancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a spatially smoothed vacancy grid for each quarter."""
    data = DataFolder(spark, data_dir)
    return vacancy.vacancy_grid(data.read("address_snapshots"), data.read("geocodes"))


def vacancy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatially contiguous clusters of vacant addresses in each quarter."""
    data = DataFolder(spark, data_dir)
    return vacancy.vacancy_clusters(
        data.read("address_snapshots"), data.read("geocodes")
    )


def vacant_address_estimates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of addresses that were ever vacant, using incrementally updated sketches."""
    warehouse = Warehouse(spark, data_dir, warehouse_dir)
    extend_vacancy_sketches(warehouse, warehouse.inputs.read("address_snapshots"))
    return estimates.vacant_address_estimates(warehouse.vacancy_sketches.read())
