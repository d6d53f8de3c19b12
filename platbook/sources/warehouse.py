"""The warehouse tables maintained by the jobs, stored under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from platbook import schemas
from platbook.schemas import KEY, PERIOD
from platbook.sources.external import ExternalTable, TableStore
from platbook.sources.folder import DataFolder
from platbook.sources.scratch import scratch_path
from platbook.sources.table import Table


class _TableDescriptor:
    """Declares a warehouse table that is named after its attribute and opened lazily on first access.

    A table with a `target_key` is stored in the warehouse's target, if any, and reads are range-partitioned by that key.
    """

    def __init__(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        target_key: str | None = None,
    ):
        self.target_key = target_key
        self.schema = schema
        self.partition_by = partition_by

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, warehouse: "Warehouse", owner: type) -> Table | ExternalTable:
        if warehouse.target and self.target_key:
            table = ExternalTable(
                warehouse.spark,
                warehouse.target,
                self.name,
                self.schema,
                self.target_key,
            )
        else:
            is_seeded = self.name not in warehouse.start_empty and warehouse.inputs.has(
                self.name
            )
            seed_path = warehouse.inputs.path(self.name) if is_seeded else None
            table = Table(
                warehouse.spark,
                f"{warehouse.root}/{self.name}",
                self.schema,
                self.partition_by,
                seed_path,
            )
        setattr(warehouse, self.name, table)
        return table


class Warehouse:
    """Provides the tables stored under `root` and the read-only `inputs` in `data_dir`.

    Each table is seeded from the input of the same name, if any, unless it is listed in `start_empty`. If `root`
    is omitted, the warehouse uses a new scratch directory for the lifetime of the Spark application. If `target`
    is given, the six tables used by the routine tasks are stored in that database or catalog schema instead.
    """

    address_snapshots = _TableDescriptor(
        schemas.SNAPSHOTS, partition_by=PERIOD, target_key=KEY
    )
    snapshot_quarantine = _TableDescriptor(schemas.SNAPSHOT_QUARANTINE)
    property_sales = _TableDescriptor(
        schemas.SALES, partition_by=PERIOD, target_key="sale_id"
    )
    sale_violations = _TableDescriptor(schemas.SALE_VIOLATIONS)
    addresses = _TableDescriptor(schemas.ADDRESSES, target_key=KEY)
    address_states = _TableDescriptor(schemas.STATES, target_key=KEY)
    geocodes = _TableDescriptor(schemas.GEOCODES, target_key=KEY)
    geocode_cache = _TableDescriptor(schemas.GEOCODE_CACHE)
    service_calls = _TableDescriptor(schemas.SERVICE_CALLS)
    sale_geocodes = _TableDescriptor(schemas.SALE_GEOCODES)
    parcel_links = _TableDescriptor(schemas.LINKS, target_key=KEY)
    address_master = _TableDescriptor(schemas.ADDRESS_MASTER)
    parcel_master = _TableDescriptor(schemas.PARCEL_MASTER)
    vacancy_sketches = _TableDescriptor(schemas.VACANCY_SKETCHES)

    # Streaming sinks. Read the upserted tables through the readers of the same name in platbook.streaming.
    live_snapshots = _TableDescriptor(schemas.LIVE_SNAPSHOTS, partition_by=PERIOD)
    live_quarantine = _TableDescriptor(schemas.SNAPSHOT_QUARANTINE)
    live_sales = _TableDescriptor(schemas.LIVE_SALES)
    live_addresses = _TableDescriptor(schemas.LIVE_ADDRESSES)
    live_observations = _TableDescriptor(
        schemas.LIVE_OBSERVATIONS, partition_by=["key_bucket"]
    )
    live_states = _TableDescriptor(schemas.LIVE_STATES, partition_by=["key_bucket"])
    live_vacancy_counts = _TableDescriptor(schemas.LIVE_VACANCY_COUNTS)

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        start_empty: Sequence[str] = (),
        target: TableStore | None = None,
    ):
        self.spark = spark
        self.inputs = DataFolder(spark, data_dir)
        self.root = root or scratch_path(spark, "warehouse")
        self.start_empty = start_empty
        self.target = target

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of the tables maintained by batch jobs."""
        all_names = [
            name
            for name, member in vars(cls).items()
            if isinstance(member, _TableDescriptor)
        ]
        return [name for name in all_names if not name.startswith("live_")]

    def table(self, name: str) -> Table:
        if name not in self.table_names():
            raise ValueError(f"The warehouse has no table called {name}.")
        return getattr(self, name)

    def create_views(self) -> None:
        """Register the current snapshot of each batch table as a temporary view of the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must stay with the tables that the stream writes."""
        return f"{self.root}/checkpoints/{stream_name}"
