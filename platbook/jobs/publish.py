"""Jobs that publish the joined tables: parcel links, the address master and the parcel master."""

from pyspark.sql import DataFrame

from platbook.jobs.geocode import append_geocodes
from platbook.jobs.report import Report, report
from platbook.sources.scratch import materialize
from platbook.sources.warehouse import Warehouse
from platbook.transforms import linking
from platbook.transforms.addresses import addresses_with_vacancy, unique_addresses
from platbook.transforms.geocoding import Resolver
from platbook.transforms.sale_vacancy import address_master, parcel_master


def rebuild_links(
    warehouse: Warehouse, addresses: DataFrame, parcels: DataFrame, city: str
) -> Report:
    """Overwrite the link table. It is computed in a single query plan, so there are no staging tables to clean up."""
    counts = warehouse.parcel_links.replace(
        linking.build_link_table(addresses, parcels, city),
        **linking.link_outcome_conditions()
    )
    return report(
        "Addresses matched",
        counts["matched"],
        unmatched_addresses=counts["unmatched_addresses"],
        unmatched_parcels=counts["unmatched_parcels"],
    )


def rebuild_master(
    warehouse: Warehouse, parcels: DataFrame, city: str, resolver: Resolver
) -> Report:
    """Geocode pending addresses, then overwrite the denormalized address master table."""
    addresses = materialize(addresses_with_vacancy(warehouse.address_snapshots.read()))
    append_geocodes(warehouse, addresses, resolver)
    return _publish_addresses(
        warehouse,
        addresses,
        linking.link_addresses_to_parcels(addresses, parcels, city),
    )


def publish_addresses(warehouse: Warehouse) -> Report:
    """Overwrite the address master using the stored geocodes and links, which must already be up to date."""
    # Omit the address fields: the master doesn't use them, and Spark can't prune them because they are grouping keys.
    addresses = addresses_with_vacancy(warehouse.address_snapshots.read(), fields=())
    return _publish_addresses(warehouse, addresses, warehouse.parcel_links.read())


def _publish_addresses(
    warehouse: Warehouse, addresses: DataFrame, links: DataFrame
) -> Report:
    master = address_master(
        addresses, warehouse.geocodes.read(), links, warehouse.property_sales.read()
    )
    return report(
        "Addresses published", warehouse.address_master.replace(master)["rows"]
    )


def publish_parcels(warehouse: Warehouse, parcels: DataFrame, city: str) -> Report:
    """Overwrite the denormalized parcel master table, which covers every parcel on the roll."""
    snapshots = warehouse.address_snapshots.read()
    links = materialize(
        linking.link_addresses_to_parcels(unique_addresses(snapshots), parcels, city)
    )
    master = parcel_master(parcels, links, warehouse.property_sales.read(), snapshots)
    return report("Parcels published", warehouse.parcel_master.replace(master)["rows"])
