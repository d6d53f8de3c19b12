from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from platbook.functions import address, dates, geo, names
from platbook.functions.parsing import parse_text
from platbook.functions.text import trigrams
from platbook.schemas import DATE, MONEY, DOUBLE, LONG
from tests.support import create_dataframe


@pytest.fixture
def check(spark):
    def check_cases(function, cases, dtype="string"):
        df = create_dataframe(spark, f"value {dtype}", [(value,) for value in cases])
        assert dict(df.select("value", function(F.col("value"))).collect()) == cases

    return check_cases


def test_splits_address_line_into_normalized_components(check):
    check(
        lambda line: F.struct(*address.split_address_line(line)),
        {
            "12 East Maple Street": ("12", "E", "MAPLE", "ST"),
            " 12\te.  maple\nst., ": ("12", "E", "MAPLE", "ST"),
            "5 St Aubin St": ("5", "", "ST AUBIN", "ST"),
            "7 North St.": ("7", "", "NORTH", "ST"),
            "7 N Court St": ("7", "N", "COURT", "ST"),
            "7 Court": ("7", "", "COURT", ""),
            "7 West": ("7", "", "WEST", ""),
            "12a NE Red Oak Way": ("12A", "", "NE RED OAK WAY", ""),
            "12ab Oak": ("", "", "12AB OAK", ""),
            "12 1/2 Rémy Blvd": ("12", "", "1/2 RÉMY", "BLVD"),
            "Eastern Avenue": ("", "", "EASTERN", "AVE"),
            "40": ("40", "", "", ""),
            ".": ("", "", "", ""),
        },
    )


def test_po_box_exclusion_requires_exact_match(check):
    check(
        address.is_street_address,
        {" PO BOX ": False, None: False, "po box": True, "P.O. BOX": True, "OAK": True},
    )


def test_house_number_value(check):
    check(
        address.house_number_value,
        {"007": 7, "12A": None, "1234567890": None, "": None, "5\n": None},
    )


def test_parses_integers(check):
    cases = {"0042": 42, "-7": -7, "+7": 7, "9999999999": 9999999999, None: None}
    invalid = ["14.0", "12 34", " 7", "7\n", "1e3", "٣", "9" * 20]
    check(lambda text: parse_text(text, LONG), cases | dict.fromkeys(invalid))


def test_parses_decimals_and_doubles(check):
    prices = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.50"),
        "12": Decimal("12.00"),
    }
    check(
        lambda text: parse_text(text, MONEY),
        prices | dict.fromkeys(["$12,500", "1e3", "9" * 17]),
    )
    check(
        lambda text: parse_text(text, DOUBLE),
        {"-38.5": -38.5} | dict.fromkeys(["NaN", "Infinity", "1d"]),
    )


def test_parses_dates(check):
    leap_day = date(2024, 2, 29)
    invalid = [
        "02/29/2023",
        "00/00/0000",
        "0000-01-01",
        "2/9/2024",
        "2024",
        "2024-02-29 10:00",
        "13/01/2024",
    ]
    check(
        lambda text: parse_text(text, DATE),
        {"2024-02-29": leap_day, "02/29/2024": leap_day} | dict.fromkeys(invalid),
    )
    check(
        lambda text: parse_text(text, DATE, ["dd.MM.yyyy"]),
        {"29.02.2024": leap_day, "2024-02-29": leap_day},
    )
    check(
        lambda text: parse_text(text, TimestampNTZType()),
        {"02/29/2024": datetime(2024, 2, 29), "soon": None},
    )


def test_first_quarter_from(check):
    check(
        dates.first_quarter_from,
        {date(2024, 4, 1): date(2024, 4, 1), date(2024, 10, 2): date(2025, 1, 1)},
        "date",
    )


def test_trigrams_count_code_points(check):
    check(
        trigrams,
        {"A": [" A "], "AAAA": [" AA", "AAA", "AA "], "É𝄞B": [" É𝄞", "É𝄞B", "𝄞B "]},
    )


def test_points_have_longitude_first(check):
    check(
        lambda latitude: geo.point_text(geo.make_point(F.lit(-83.25), latitude)),
        {42.5: "SRID=4326;POINT(-83.25 42.5)", None: None},
        "double",
    )


def test_distance_across_antimeridian(check):
    def distance_from_reference(longitude):
        return F.round(
            geo.distance_m(
                geo.make_point(F.lit(179.5), F.lit(0.0)),
                geo.make_point(longitude, F.lit(0.0)),
            )
        )

    check(
        distance_from_reference,
        {-179.5: 111195.0, 179.5: 0.0, -0.5: 20015087.0, None: None},
        "double",
    )


def test_normalizes_party_names(check):
    # The names are synthetic.
    check(
        names.party_name,
        {
            "Alder Holdings L.L.C. ": "ALDER HOLDINGS LLC",
            "Alder and Sons Incorporated": "ALDER & SONS INC",
            "ALDER TRUST\nC/O BIRCH TITLE": "ALDER TRUST",
            "ALDER, ANN A\\K\\A ANNIE": "ALDER, ANN",
            'ALDER, ANN "THE ELDER"': "ALDER, ANN",
            "SANDAKAN, ANDY": "SANDAKAN, ANDY",
        },
    )
