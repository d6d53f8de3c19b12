from platbook.schemas import SNAPSHOTS
from platbook.transforms.vacancy import building_vacancy
from tests.support import create_dataframe, quarter, collect_sorted_rows

FIELDS = (
    "street_num",
    "street_name",
    "secondary_unit_designator",
    "secondary_unit_number",
    "address_vacancy_indicator",
)

# Synthetic addresses with deliberate data quality issues.
ADDRESSES = [
    ("1", "OAK", None, None, "N"),
    ("1", " oak", "", " ", "Y"),
    ("1", "OAK", "APT", "1", "y"),
    ("1 ", "OAK", "apt", "1", None),
    ("1", "OAK", "STE", "1", "Y"),
    ("2", "OAK", "APT", "1", "Y"),
    ("2", "OAK", "APT", "1", "N"),
    ("3", "ELM", None, None, "Y"),
    ("", "", "A", None, "N"),
    ("", " ", None, "A", "N"),
    ("", " ", None, "a", "Y"),
    *(
        (*street, "APT", unit, "Y")
        for street in [(None, "ELM"), ("4", None), ("5", "PO BOX ")]
        for unit in "12"
    ),
]


def test_counts_distinct_units_with_nulls_format_variants_and_duplicates(any_spark):
    periods = [quarter(2022, 1), quarter(2022, 2), quarter(2022, 2), {}]
    rows = [
        dict(zip(FIELDS, address)) | period
        for address in ADDRESSES
        for period in periods
    ]
    buildings = building_vacancy(create_dataframe(any_spark, SNAPSHOTS, rows))
    assert (
        collect_sorted_rows(buildings, "street_name", "units", "vacant_units")
        == [("", 2, 1)] * 3 + [("OAK", 3, 2)] * 3
    )


def test_empty_input_returns_no_buildings(spark):
    assert not building_vacancy(create_dataframe(spark, SNAPSHOTS, [])).collect()
