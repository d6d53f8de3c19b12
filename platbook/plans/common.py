"""Inputs shared by multiple queries."""

from pyspark.sql import DataFrame

from platbook.sources.folder import DataFolder
from platbook.sources.inbox import TableInbox
from platbook.transforms import addresses, deliveries, geocoding, linking, vacancy

# The city covered by the parcel roll. The address feed also includes its suburbs.
CITY = "MARROWGATE"


def address_table(data: DataFolder) -> DataFrame:
    return addresses.unique_addresses(data.read("address_snapshots"))


def delivered_rows(data: DataFolder) -> DataFrame:
    return deliveries.validate_snapshots(TableInbox(data).address_text()).accepted()


def load_address_parcels(data: DataFolder, city: str) -> DataFrame:
    return linking.link_addresses_to_parcels(
        address_table(data), data.read("parcels"), city
    )


def load_parcel_vacancy(data: DataFolder, city: str) -> DataFrame:
    return vacancy.parcel_vacancy(
        data.read("address_snapshots"), load_address_parcels(data, city)
    )


def build_offline_resolver(data: DataFolder) -> geocoding.Resolver:
    return geocoding.build_range_resolver(data.read("street_ranges"))
