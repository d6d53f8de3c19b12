"""Edge-case tests for each report, with hand-computed expected results. All records are synthetic."""

from datetime import date

import pytest

from platbook.plans.catalog import discover_queries
from tests.support import assert_rows_equal, quarter, write_input_tables

QUERIES = discover_queries()

# Q2 2021 is missing for every address.
QUARTERS = [quarter(2021, 1), quarter(2021, 3), quarter(2021, 4), quarter(2022, 1)]
Q1, Q3, Q4, NEXT_Q1 = (period["start_date"] for period in QUARTERS)

# Address key -> (house number, zip code, vacancy flag per quarter). A dash marks a quarter with no row.
HOMES = {1: ("10", "A", "YYNY"), 2: ("20", None, "NYYN"), 3: ("12 1/2", "A", "N-YN")}

# Sale id, parcel, date, seller and buyer. Sale 3 is a same-day resale, and the seller in sale 5 matches no earlier buyer.
DEEDS = [
    (1, "ten", date(2021, 5, 15), "ANN", "Bo "),
    (2, "ten", date(2021, 8, 1), "BO", "CY"),
    (3, "ten", date(2021, 8, 1), "cy", "DI"),
    (4, "ten", date(2022, 2, 1), "BO", "di"),
    (5, "ten", date(2023, 1, 1), "STRANGER", ""),
    (6, "twenty", date(2021, 5, 15), None, "ED"),
    (7, None, date(2021, 11, 1), "FAY", "GUS"),
]


@pytest.fixture(scope="module")
def result(spark, tiny_data, tmp_path_factory):
    street_fields = {
        "street_name": "OAK",
        "street_suffix": "ST",
        "city_name": "MARROWGATE",
        "county_name": "C",
    }
    snapshots = [
        {
            "address_key": key,
            "street_num": house_number,
            "zip_code": zip_code,
            "address_vacancy_indicator": flag,
        }
        | street_fields
        | period
        for key, (house_number, zip_code, flags) in HOMES.items()
        for flag, period in zip(flags, QUARTERS)
        if flag != "-"
    ]
    sales = [
        dict(zip(("sale_id", "parcel_id", "sale_date", "grantor", "grantee"), deed))
        for deed in DEEDS
    ]
    house_number_by_parcel = {"ten": 10, "twelve": 12, "twenty": 20, "field": 900}
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("worked"),
        tiny_data,
        address_snapshots=snapshots + snapshots[:1],
        property_sales=[sale | QUARTERS[0] for sale in sales],
        parcels=[
            {
                "parcel_id": parcel_id,
                "street_number": house_number,
                "street_name": "Oak",
            }
            for parcel_id, house_number in house_number_by_parcel.items()
        ],
    )
    return lambda name: QUERIES[name](spark, data_dir)


def test_vacancy_rates_group_null_zip_separately_and_require_prior_year_for_change(
    result,
):
    rates = result("vacancy_rates").collect()
    assert_rows_equal(
        [row[1:] for row in rates if row.start_date == NEXT_Q1],
        [
            ("all", None, None, 3, 1, 1 / 3, 0),
            ("county", "C", None, 3, 1, 1 / 3, 0),
            ("zip", "C", None, 1, 0, 0.0, 0),
            ("zip", "C", "A", 2, 1, 0.5, 0),
        ],
    )
    assert [row.vacant_change for row in rates if row.start_date != NEXT_Q1] == [
        None
    ] * 12


def test_vacancy_spell_spans_missing_quarter(result):
    assert_rows_equal(
        result("vacancy_spells"),
        [
            (1, Q1, date(2021, 9, 30), 2, True, Q4),
            (1, NEXT_Q1, date(2022, 3, 31), 1, False, None),
            (2, Q3, date(2021, 12, 31), 2, False, NEXT_Q1),
            (3, Q4, date(2021, 12, 31), 1, False, NEXT_Q1),
        ],
    )


def test_survival_excludes_left_censored_spells_and_right_censors_open_spells(result):
    assert_rows_equal(
        result("vacancy_survival"), [(1, 3, 1, 1, 2 / 3), (2, 1, 1, 0, 0.0)]
    )


def test_transitions_skip_missing_quarter_and_count_absent_addresses(result):
    assert_rows_equal(
        result("vacancy_transitions"),
        [
            (Q3, "vacant", "vacant", Q1, 1, 1.0),
            (Q3, "occupied", "vacant", Q1, 1, 0.5),
            (Q3, "occupied", "absent", Q1, 1, 0.5),
            (Q4, "vacant", "occupied", Q3, 1, 0.5),
            (Q4, "vacant", "vacant", Q3, 1, 0.5),
            (Q4, "absent", "vacant", Q3, 1, 1.0),
            (NEXT_Q1, "occupied", "vacant", Q4, 1, 1.0),
            (NEXT_Q1, "vacant", "occupied", Q4, 2, 1.0),
        ],
    )


def test_state_as_of_date_in_missing_quarter_returns_only_spanning_runs(result):
    assert [row[:5] for row in result("state_as_of").collect()] == [
        (1, date(2021, 5, 15), Q1, date(2021, 9, 30), "Y")
    ]


def test_change_log_compares_with_previous_row_across_gaps(result):
    assert_rows_equal(
        result("state_change_log").drop("column_name"),
        [
            (1, Q4, Q3, "Y", "N"),
            (1, NEXT_Q1, Q4, "N", "Y"),
            (2, Q3, Q1, "N", "Y"),
            (2, NEXT_Q1, Q4, "Y", "N"),
            (3, Q4, Q1, "N", "Y"),
            (3, NEXT_Q1, Q4, "Y", "N"),
        ],
    )


def test_same_day_resale_creates_zero_length_ownership_period(result):
    assert_rows_equal(
        result("ownership_periods"),
        [
            (1, "ten", "BO", date(2021, 5, 15), date(2021, 8, 1), 1),
            (2, "ten", "CY", date(2021, 8, 1), date(2021, 8, 1), 1),
            (3, "ten", "DI", date(2021, 8, 1), None, 2),
            (6, "twenty", "ED", date(2021, 5, 15), None, 1),
        ],
    )


def test_title_chain_parent_can_be_non_adjacent_sale(result):
    assert_rows_equal(
        result("title_chains").drop("parcel_id"),
        [
            (1, None, 1, 0, False),
            (2, 1, 1, 1, False),
            (3, 2, 1, 2, False),
            (4, 1, 1, 1, False),
            (5, None, 5, 0, True),
            (6, None, 6, 0, False),
        ],
    )


def test_vacancy_at_sale_in_missing_quarter_requires_spanning_run(result):
    vacant = (1, 1, "vacant")
    unknown = (0, 0, "unknown")
    assert_rows_equal(
        result("vacancy_at_sale").drop("parcel_id", "sale_date"),
        [
            (1, *vacant),
            (2, *vacant),
            (3, *vacant),
            (4, *vacant),
            (5, *unknown),
            (6, *unknown),
            (7, *unknown),
        ],
    )


def test_resale_does_not_censor_time_to_reoccupancy(result):
    assert_rows_equal(
        result("reoccupancy_after_sale").drop("parcel_id", "sale_date"),
        [(2, Q4, 61, NEXT_Q1), (3, Q4, 61, NEXT_Q1), (4, None, None, NEXT_Q1)],
    )


def test_fractional_house_number_matches_on_base_number(result):
    expected = [
        (1, "ten", "address"),
        (2, "twenty", "address"),
        (3, "twelve", "base_number"),
    ]
    assert_rows_equal(result("link_cascade"), expected)


def test_parcel_master_includes_parcels_without_addresses_or_sales(result):
    assert_rows_equal(
        result("parcel_master").drop("last_sale_date", "last_sale_price"),
        [
            ("field", 0, None, None, None, "unknown", None),
            ("ten", 1, "DI", date(2021, 8, 1), 5, "vacant", NEXT_Q1),
            ("twelve", 0, None, None, None, "unknown", None),
            ("twenty", 1, "ED", date(2021, 5, 15), 6, "occupied", None),
        ],
    )
