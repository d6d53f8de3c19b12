"""Tests for model accuracy on held-out data and for data leakage."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from platbook.models import (
    address_parser,
    link_match,
    owners,
    parsed_links,
    prices,
    street_segments,
    vacancy_risk,
)
from platbook.plans.common import CITY, address_table
from platbook.plans.definitions import load_sql_definition
from platbook.plans.models import queries
from platbook.schemas import ADDRESSES, GEOCODES, SALES, SNAPSHOTS
from platbook.sources.folder import DataFolder
from platbook.transforms import linking, relinking
from platbook.transforms.sales import get_market_sales, repeat_sales, sale_parcel_repair
from platbook.transforms.vacancy import build_vacancy_observations
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    quarter,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def data(spark, large_data):
    return DataFolder(spark, large_data)


def area_under_roc(labelled_scores):
    positives, negatives = (
        np.array([score for label, score in labelled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_link_scores_meet_held_out_auc_without_label_leakage(data):
    reviews_df = data.read("link_reviews")
    cutoff = date(2024, 1, 1)
    sources = address_table(data), data.read("parcels"), data.read("geocodes")
    scored = link_match.score_reviews(reviews_df, *sources, cutoff)
    rows = scored.rows.join(
        reviews_df.select("review_id", "is_match"), "review_id"
    ).collect()
    assert len(rows) == reviews_df.count() and all(
        0 <= row.match_score <= 1 for row in rows
    )
    assert len(
        {(row.address_key, row.parcel_id, row.match_score) for row in rows}
    ) == len({row[1:3] for row in rows})
    auc = area_under_roc(
        [(row.is_match, row.match_score) for row in rows if row.held_out]
    )
    assert auc >= 0.9 and scored.quality["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )

    flipped_labels_df = reviews_df.withColumn(
        "is_match", F.col("is_match") != (F.col("queued_on") >= cutoff)
    )
    assert_rows_equal(
        link_match.score_reviews(flipped_labels_df, *sources, cutoff).rows, scored.rows
    )


def test_pair_features_consider_every_parcel_address(spark, data):
    street_addresses = [(10, "ASH"), (20, "MAPEL"), (30, "YEW")]
    parcel_rows = [
        {"parcel_id": "p", "street_number": number, "street_name": name}
        for number, name in street_addresses
    ]
    features_df = link_match.with_pair_features(
        create_dataframe(spark, "address_key long, parcel_id string", [(1, "p")]),
        create_dataframe(
            spark,
            ADDRESSES,
            [{"address_key": 1, "street_num": "20", "street_name": "MAPLE"}],
        ),
        create_dataframe(spark, data.read("parcels").schema, parcel_rows),
        create_dataframe(spark, GEOCODES, []),
    )
    assert_rows_equal(features_df.select("same_number", "name_likeness"), [(1.0, 0.6)])


def test_price_model_fits_high_value_sales_and_is_robust_to_nominal_prices(spark, data):
    terms = {"term_of_sale": "MARKET", "is_multi_parcel_sale": "N"}
    training_sales = (
        [("house", 50_000, 2022)] * 200
        + [("house", 1, 2022)] * 4
        + [("tower", 9_000_000, 2022)] * 20
    )
    sale_rows = [
        {
            "sale_id": n,
            "parcel_id": parcel_id,
            "amt_sale_price": price,
            "sale_date": date(year, 1, 1),
            **terms,
        }
        for n, (parcel_id, price, year) in enumerate(
            [("house", 1, 2023), ("tower", 1, 2023), *training_sales]
        )
    ]
    parcel_rows = [
        {"parcel_id": "house", "floor_area": 1_000},
        {"parcel_id": "tower", "floor_area": 90_000},
    ]
    parcels_df = create_dataframe(spark, data.read("parcels").schema, parcel_rows)
    predictions_df = prices.predict_prices(
        create_dataframe(spark, SALES, sale_rows), parcels_df, date(2023, 1, 1)
    ).rows
    assert [row[2] for row in collect_sorted_rows(predictions_df)] == pytest.approx(
        [50_000, 9_000_000], rel=0.1
    )


def test_vacancy_risk_meets_auc_and_calibration_without_future_leakage(data):
    snapshots_df = data.read("address_snapshots")
    origin = date(2023, 10, 1)
    rows = vacancy_risk.vacancy_risk(snapshots_df, origin).rows.collect()
    outcomes_df = (
        build_vacancy_observations(snapshots_df)
        .where("year(start_date) = 2024")
        .groupBy("address_key")
        .agg(F.max("vacant"))
    )
    occupied_df = (
        build_vacancy_observations(snapshots_df)
        .where((F.col("start_date") == origin) & ~F.col("vacant"))
        .select("address_key")
    )
    assert_rows_equal(
        [row[:2] for row in rows], occupied_df.join(outcomes_df, "address_key", "left")
    )
    labelled_scores = [
        (row.turned_vacant, row.risk) for row in rows if row.turned_vacant is not None
    ]
    observed_rate, mean_risk = np.mean(labelled_scores, axis=0)
    assert (
        area_under_roc(labelled_scores) >= 0.6
        and 1 / 1.5 <= mean_risk / observed_rate <= 1.5
    )

    without_future_df = vacancy_risk.vacancy_risk(
        snapshots_df.where(F.col("start_date") <= origin), origin
    ).rows
    assert_rows_equal(
        without_future_df.select("address_key", "risk"),
        [(row.address_key, row.risk) for row in rows],
    )


def test_predicted_prices_beat_median_baseline_without_future_leakage(data):
    sales_df = data.read("property_sales")
    cutoff = date(2023, 1, 1)
    rows = prices.predict_prices(sales_df, data.read("parcels"), cutoff).rows.collect()
    market_sales = get_market_sales(sales_df).collect()
    held_out = [
        (sale.sale_id, sale.price) for sale in market_sales if sale.sale_date >= cutoff
    ]
    assert_rows_equal([row[:2] for row in rows], held_out)
    median_price = np.median(
        [float(sale.price) for sale in market_sales if sale.sale_date < cutoff]
    )
    model_error, baseline_error = np.median(
        [
            [
                abs(math.log(prediction / float(row.price)))
                for prediction in (row.predicted_price, median_price)
            ]
            for row in rows
        ],
        axis=0,
    )
    assert model_error <= 0.7 * baseline_error

    perturbed_price = F.col("amt_sale_price") * F.when(
        F.col("sale_date") >= cutoff, 3
    ).otherwise(1)
    rerun_df = prices.predict_prices(
        sales_df.withColumn("amt_sale_price", perturbed_price),
        data.read("parcels"),
        cutoff,
    ).rows
    assert_rows_equal(
        rerun_df.select("sale_id", "predicted_price"),
        [(row.sale_id, row.predicted_price) for row in rows],
    )


def test_price_index_matches_least_squares_fit(spark, data):
    resales_df = repeat_sales(data.read("property_sales"))
    pairs = resales_df.where("year(sale_date) != year(previous_sale_date)").collect()
    years = sorted(
        {
            day.year
            for pair in pairs
            for day in (pair.sale_date, pair.previous_sale_date)
        }
    )
    design_matrix = np.array(
        [
            [
                (pair.sale_date.year == year) - (pair.previous_sale_date.year == year)
                for year in years
            ]
            for pair in pairs
        ]
    )
    log_levels, *_ = np.linalg.lstsq(
        design_matrix[:, 1:], np.log([pair.price_ratio for pair in pairs])
    )
    expected = zip(
        years, np.abs(design_matrix).sum(axis=0), 100 * np.exp([0, *log_levels])
    )
    assert_rows_equal(queries.repeat_sales_index(spark, data.root), expected)


def test_price_index_is_null_for_disconnected_years(spark):
    resales = [
        (2010, 2012, 2.0),
        (2011, 2012, 4.0),
        (2015, 2016, 3.0),
        (2018, 2018, 9.0),
    ]
    rows = [
        (date(purchase_year, 1, 1), date(sale_year, 6, 1), ratio)
        for purchase_year, sale_year, ratio in resales
    ]
    index_df = prices.price_index(
        create_dataframe(
            spark, "previous_sale_date date, sale_date date, price_ratio double", rows
        )
    )
    assert_rows_equal(
        index_df,
        [
            (2010, 1, 100.0),
            (2011, 1, 50.0),
            (2012, 2, 200.0),
            (2015, 1, None),
            (2016, 1, None),
        ],
    )


def test_street_segment_k_means_converges(spark, large_data):
    streets_pdf = queries.street_vacancy_segments(spark, large_data).toPandas()
    centroids = streets_pdf.groupby("segment")[street_segments.RATES].mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["late_rate"].is_monotonic_increasing
    )
    points = streets_pdf[street_segments.RATES].to_numpy()
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), streets_pdf["segment"] - 1
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_each_distinct_point_gets_a_cluster_when_fewer_than_k(spark):
    flags = {"ASH": "YY", "ELM": "YN", "FIR": "NN", "OAK": "NN", None: "NY", "YEW": "Y"}
    rows = [
        {
            "zip_code": "1",
            "street_name": street,
            "address_vacancy_indicator": flag,
            **quarter(year, 1),
        }
        for street, history in flags.items()
        for year, flag in zip((2021, 2022), history)
    ]
    segments_df = street_segments.cluster_streets(
        create_dataframe(spark, SNAPSHOTS, rows), date(2022, 1, 1)
    )
    assert collect_sorted_rows(segments_df, "street_name", "segment") == [
        ("ASH", 3),
        ("ELM", 2),
        ("FIR", 1),
        ("OAK", 1),
    ]


@pytest.fixture(scope="module")
def parser(data):
    return address_parser.AddressParser.train(
        data.read("address_labels").where("year(queued_on) < 2024")
    )


def test_parser_generalizes_to_unseen_lines_and_streets(spark, parser):
    # The address lines and their misspellings are synthetic test data.
    expected = {
        "12 1/2 East Quillfeather Avenue, Apt 4": (
            "12",
            "1/2",
            "",
            "E",
            "QUILLFEATHER",
            "AVE",
            "4",
        ),
        "40 - 44 n. red marrow st. #7": ("40", "", "44", "N", "RED MARROW", "ST", "7"),
        "7 North St": ("7", "", "", "", "NORTH", "ST", ""),
        "5A St Quentin Rd": ("5", "A", "", "", "ST QUENTIN", "RD", ""),
        "Quillfeather Way Unit 2": ("", "", "", "", "QUILLFEATHER", "WAY", "2"),
        "Unit 2B 900 Oak Srteet": ("900", "", "", "", "OAK", "ST", "2B"),
    }
    parsed_df = parser.parse(
        create_dataframe(spark, "line string", zip([*expected, " ", None]))
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(parsed_df, "line", *address_parser.ADDRESS_PARTS)
    } == expected


def test_parser_matches_held_out_labels(data, parser):
    labels_df = (
        data.read("address_labels")
        .where("year(queued_on) = 2024")
        .dropna()
        .withColumnRenamed("line_text", "line")
    )
    parts_by_line = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            parser.parse(labels_df), "line", *address_parser.ADDRESS_PARTS
        )
    }
    rows = collect_sorted_rows(labels_df, "line", *address_parser.ADDRESS_PARTS)
    assert (
        np.mean([parts_by_line.get(row[0], ("",) * 7) == row[1:] for row in rows])
        >= 0.95
    )


def test_parsed_links_recall_exact_and_base_number_matches(data, parser):
    addresses_df = address_table(data)
    parcels_df = data.read("parcels")
    parser_links_df = parsed_links.link_mail_addresses(
        parser, addresses_df, parcels_df, CITY
    )
    rule_links_df = linking.link_addresses_to_parcels(addresses_df, parcels_df, CITY)
    parser_pairs = set(collect_sorted_rows(parser_links_df, "address_key", "parcel_id"))
    assert parser_links_df.count() == rule_links_df.count()
    for links_df, min_recall in (
        (linking.get_matched_pairs(rule_links_df), 0.95),
        (relinking.link_by_base_number(rule_links_df, parcels_df), 0.85),
    ):
        assert (
            np.mean([link in parser_pairs for link in collect_sorted_rows(links_df)])
            >= min_recall
        )


def test_parser_links_more_correct_parcels_than_rule_based_matching(data, parser):
    sales_df = data.read("property_sales")
    parcels_df = data.read("parcels")
    scored = parsed_links.link_sale_addresses(
        parser, sales_df, parcels_df, data.read("address_snapshots")
    )
    assert_rows_equal(
        scored.rows.select("sale_id"), sales_df.select("sale_id").dropna().distinct()
    )
    assert (
        scored.quality["same_street_name"] >= 0.98
        and scored.quality["same_house_number"] >= 0.98
    )
    ground_truth = set(
        collect_sorted_rows(sales_df.dropna(subset="parcel_id"), "sale_id", "parcel_id")
    )
    rule_links_df = sale_parcel_repair(
        sales_df.withColumn("parcel_id", F.lit("unknown")), parcels_df
    )
    parser_correct_count, rule_correct_count = (
        len(ground_truth & set(collect_sorted_rows(links_df, "sale_id", "parcel_id")))
        for links_df in (scored.rows, rule_links_df)
    )
    assert parser_correct_count > rule_correct_count


def test_owner_resolution_requires_evidence_beyond_name_similarity(spark):
    # The names and their misspellings are synthetic test data.
    purchases = [(f"lot {n}", "ALDER HOLDINGS LLC") for n in range(20)]
    purchases += [(f"row {n}", "ELM FUND 1 LLC") for n in range(20)]
    purchases += [
        ("a", "Alder Holdings, L.L.C."),
        ("b", "ALDER HODLINGS LLC\nC/O BIRCH TITLE"),
        ("c", "ELM FUND 2 LLC"),
        ("d", "HALLOWAY, MARA"),
        ("e", "HALLOWAY, MARA"),
        ("e", "HALOWAY, MARA"),
        ("f", "HALLOWAY, SARA"),
        ("lot 0", "HALLOWAY, SARA"),
        ("g", " "),
        ("h", None),
    ]
    rows = [
        {
            "sale_id": sale_id,
            "parcel_id": parcel_id,
            "grantee": name,
            "sale_date": date(2020, 1, 1),
        }
        for sale_id, (parcel_id, name) in enumerate(purchases)
    ]
    resolved_df = owners.resolve_owners(create_dataframe(spark, SALES, rows))
    assert collect_sorted_rows(resolved_df.drop("name", "mentions").distinct()) == [
        ("ALDER HOLDINGS LLC", True, 3, 22, 21),
        ("ELM FUND 1 LLC", True, 1, 20, 20),
        ("ELM FUND 2 LLC", True, 1, 1, 1),
        ("HALLOWAY, MARA", False, 2, 3, 2),
        ("HALLOWAY, SARA", False, 1, 2, 2),
    ]


def test_merges_short_company_typos_and_reordered_names_but_not_similar_person_names(
    spark,
):
    # The names and their misspellings are synthetic test data.
    names = (
        ["ACME LLC", "HALLOWAY, MARA"] * 10
        + ["ACNE LLC", "HALLOWAY, SARA", "JOHN SMITH"]
        + ["SMITH, JOHN"] * 2
    )
    rows = [
        {"sale_id": n, "parcel_id": str(n), "grantee": name}
        for n, name in enumerate(names)
    ]
    resolved_df = owners.resolve_owners(create_dataframe(spark, SALES, rows)).where(
        "name != owner"
    )
    assert collect_sorted_rows(resolved_df, "name", "owner") == [
        ("ACNE LLC", "ACME LLC"),
        ("JOHN SMITH", "SMITH, JOHN"),
    ]


@pytest.fixture(scope="module")
def owner_of(spark, large_data):
    return dict(
        collect_sorted_rows(
            queries.owner_resolution(spark, large_data), "name", "owner"
        )
    )


def test_owner_resolution_precision_and_recall_against_manual_reviews(data, owner_of):
    reviews = collect_sorted_rows(
        data.read("owner_reviews").dropna(), "name_a", "name_b", "is_same"
    )
    labelled_predictions = [
        (owner_of[a] == owner_of[b], label)
        for a, b, label in reviews
        if a in owner_of and b in owner_of
    ]
    assert (
        np.mean([label for prediction, label in labelled_predictions if prediction])
        >= 0.9
    )
    assert (
        np.mean([prediction for prediction, label in labelled_predictions if label])
        >= 0.85
    )


def test_buyer_reselling_under_similar_name_resolves_to_same_owner(
    large_data, owner_of
):
    transfers_sql = f"""
        SELECT lag(grantee) OVER (PARTITION BY parcel_id ORDER BY sale_date, sale_id) AS buyer, grantor
        FROM ({load_sql_definition("current_sales")})
        WHERE parcel_id IS NOT NULL
        QUALIFY buyer <> grantor AND trim(buyer) <> '' AND damerau_levenshtein(upper(buyer), upper(grantor)) <= 2
    """
    with connect_duckdb(large_data) as connection:
        variants = connection.sql(transfers_sql).fetchall()
    assert (
        np.mean([owner_of[buyer] == owner_of[seller] for buyer, seller in variants])
        >= 0.98
    )
