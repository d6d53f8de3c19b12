"""Generate a fuzzed copy of the input tables. All corruption is synthetic and for testing only.

A third of the rows share one key, parcel, deed, route, outline or point to simulate skew; nullable values are
randomly replaced with nulls or edge cases; and rows are duplicated and shuffled.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INPUT_TABLES

NON_NULL_COLUMNS = {
    "address_snapshots": {"start_date", "end_date"},
    "property_sales": {"start_date", "end_date"},
    "parcels": {"parcel_id"},
    "geocodes": {"address_key"},
    "geocode_cache": {"entry_id", "cached_at"},
    "street_ranges": {"range_id"},
}
TABLES_ALLOWING_DUPLICATES = {"address_snapshots", "property_sales", "parcels"}

HOTSPOT_COORDINATES = {"longitude": -38.6, "latitude": 41.004}
BLOCK_POLYGON = [
    {"x": x, "y": y}
    for x, y in [
        (-38.602, 41.002),
        (-38.598, 41.002),
        (-38.598, 41.005),
        (-38.602, 41.005),
    ]
]

# Each override is applied to an independently sampled third of the table's rows.
HOT_KEY_VALUES = {
    "address_snapshots": [
        {"address_key": 9140000017},
        {"zip_code": "08961", "route_num": "C001"},
    ],
    "property_sales": [
        {"parcel_id": "00-001921"},
        {"liber_page": "1:1", "sale_date": date(2023, 5, 5)},
        {"grantor": "SAME HANDS LLC", "grantee": "same hands llc "},
        {"neighborhood": None},
        HOTSPOT_COORDINATES,
    ],
    "parcels": [{"outline": BLOCK_POLYGON}, {"parcel_id": "00-001921"}],
    "geocodes": [HOTSPOT_COORDINATES],
    "street_ranges": [{"from_number": 1, "to_number": 9000}],
}

# Boundary values for each data type.
EDGE_CASE_VALUES = {
    pa.string(): [
        "",
        " ",
        "\t",
        ".",
        "0",
        "N",
        " y",
        "É𝄞",
        "\uff21",
        "1 N ST",
        "A\nB",
        "LONG " * 500,
    ],
    pa.int64(): [0, -1, 1, 10**9, 2**61, -(2**61)],
    pa.float64(): [0.0, -0.0, 90.0, -180.0, 1e-300, 1e6],
    pa.date32(): [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(1969, 12, 31),
        date(9999, 12, 31),
    ],
    pa.decimal128(18, 2): [
        Decimal("0.01"),
        Decimal("-5.00"),
        Decimal("9999999999999999.99"),
    ],
}


def _random_edge_case_value(rng: random.Random, data_type: pa.DataType):
    return rng.choice([None, rng.choice(EDGE_CASE_VALUES.get(data_type, [None]))])


def write_fuzzed_copy(source_dir: str, output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    for name in INPUT_TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in TABLES_ALLOWING_DUPLICATES:
            rows += [dict(row) for row in rng.sample(rows, len(rows) // 10)]
        nullable_fields = [
            field
            for field in table.schema
            if field.name not in NON_NULL_COLUMNS.get(name, table.column_names)
        ]
        for row in rows:
            for overrides in HOT_KEY_VALUES.get(name, ()):
                if rng.random() < 1 / 3:
                    row.update(overrides)
            row.update(
                {
                    field.name: _random_edge_case_value(rng, field.type)
                    for field in nullable_fields
                    if rng.random() < 0.04
                }
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
