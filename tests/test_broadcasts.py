"""Tables that scale with city size must not be broadcast, even when their files are small."""

import pytest

from platbook.plans.catalog import discover_queries
from platbook.sources.folder import DataFolder
from platbook.transforms.vacancy import build_geocoded_observations
from tests.support import get_physical_plan

# (query name, join key) pairs for joins where both sides scale with city size.
LARGE_JOINS = [
    ("parcel_vacancy", "address_key"),
    ("owners_of_vacant_parcels", "address_key"),
    ("owners_of_vacant_parcels", "house_number"),
    ("reoccupancy_after_sale", "address_key"),
    ("reoccupancy_after_sale", "parcel_id"),
    ("vacancy_at_sale", "address_key"),
    ("vacancy_at_sale", "house_number"),
]


def find_broadcast_joins(df, join_key):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if "BroadcastHashJoin" in line and join_key in line
    ]


@pytest.mark.parametrize("name, column", LARGE_JOINS)
def test_large_joins_are_shuffled(spark, tiny_data, name, column):
    assert not find_broadcast_joins(discover_queries()[name](spark, tiny_data), column)


def test_sales_to_parcel_quarters_join_is_shuffled(spark, tiny_data):
    result = discover_queries()["vacancy_at_sale"](spark, tiny_data)
    result.collect()
    assert not find_broadcast_joins(result, "parcel_id")


def test_observations_to_geocodes_join_is_shuffled(spark, tiny_data):
    data = DataFolder(spark, tiny_data)
    assert not find_broadcast_joins(
        build_geocoded_observations(
            data.read("address_snapshots"), data.read("geocodes")
        ),
        "address_key",
    )
