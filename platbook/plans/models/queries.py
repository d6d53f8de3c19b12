"""Model training and scoring queries. Holdout metrics are written to the 'platbook' logger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs.report import log
from platbook.models import (
    link_match,
    owners,
    parsed_links,
    prices,
    street_segments,
    vacancy_risk,
)
from platbook.models.address_parser import AddressParser
from platbook.models.fitting import PredictionResult
from platbook.plans.common import address_table
from platbook.sources.folder import DataFolder
from platbook.transforms.sales import repeat_sales


def _report_model_results(model_name: str, result: PredictionResult) -> DataFrame:
    log.info("Held-out quality of the %s: %s", model_name, result.quality)
    return result.rows


def link_match_model(
    spark: SparkSession, data_dir: str, held_out_from: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict a match probability for every pair in the manual review queue."""
    data = DataFolder(spark, data_dir)
    source_dfs = address_table(data), data.read("parcels"), data.read("geocodes")
    return _report_model_results(
        "link model",
        link_match.score_reviews(data.read("link_reviews"), *source_dfs, held_out_from),
    )


def vacancy_risk_model(
    spark: SparkSession, data_dir: str, quarter: date = date(2023, 10, 1)
) -> DataFrame:
    """Predict the risk that each address occupied in `quarter` becomes vacant within the next four quarters."""
    snapshots_df = DataFolder(spark, data_dir).read("address_snapshots")
    return _report_model_results(
        "vacancy risk model", vacancy_risk.vacancy_risk(snapshots_df, quarter)
    )


def sale_price_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the price of each market sale on or after `cutoff`."""
    data = DataFolder(spark, data_dir)
    return _report_model_results(
        "price model",
        prices.predict_prices(
            data.read("property_sales"), data.read("parcels"), cutoff
        ),
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly repeat-sales house price index."""
    return prices.price_index(
        repeat_sales(DataFolder(spark, data_dir).read("property_sales"))
    )


def street_vacancy_segments(
    spark: SparkSession, data_dir: str, late_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Group streets into four clusters by their vacancy before and since `late_from`."""
    return street_segments.cluster_streets(
        DataFolder(spark, data_dir).read("address_snapshots"), late_from
    )


def address_parse_statistical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's free-text address with a model trained on manual labels, and link it to a parcel."""
    data = DataFolder(spark, data_dir)
    parser = AddressParser.train(data.read("address_labels"))
    source_dfs = map(data.read, ("property_sales", "parcels", "address_snapshots"))
    return _report_model_results(
        "address parser", parsed_links.link_sale_addresses(parser, *source_dfs)
    )


def owner_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each raw buyer or seller name to an owner entity, with that owner's consolidated holdings."""
    return owners.resolve_owners(DataFolder(spark, data_dir).read("property_sales"))
