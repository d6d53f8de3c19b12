"""Column groups and the schemas of the stored tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BOOLEAN = BooleanType()
MONEY = DecimalType(18, 2)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    return StructType([schema[name] for name in names])


KEY = "address_key"

# Both ends of a period are inclusive.
PERIOD = ("start_date", "end_date")

# Mailing address components, excluding the unit.
ADDRESS_FIELDS = (
    "street_num",
    "street_pre_directional",
    "street_name",
    "street_post_directional",
    "street_suffix",
    "city_name",
    "state_code",
    "zip_code",
)

# A change in any of these starts a new interval in the state history. Column order sets tie-breaking priority.
STATE_COLUMNS = (
    "address_vacancy_indicator",
    "throw_back_indicator",
    "seasonal_delivery_indicator",
    "drop_indicator",
    "delivery_point_usage_code",
    "record_type_code",
    "no_stat__new_growth",
    "no_stat__vacant",
    "no_stat__throwback",
    "no_stat__drop_apartments",
    "general_nostat_indicator",
    "route_num",
    "walk_sequence",
    "congressional_district_number",
)

# Stored in the state history, but excluded from change detection.
CARRIED_COLUMNS = (
    "dnd_indicator",
    "college_indicator",
    "address_style_flag",
    "simplify_address_count",
)

# Geocoder request fields, which also form the geocode cache key.
REQUEST_FIELDS = (
    "house_number",
    "street_name",
    "street_type",
    "city",
    "state_code",
    "zip_code",
)

# Fields retained from the address feed, in the vendor's order.
SNAPSHOT_FIELDS = build_schema(
    zip_code=TEXT,
    route_num=TEXT,
    zip4=TEXT,
    walk_sequence=LONG,
    street_num=TEXT,
    street_pre_directional=TEXT,
    street_name=TEXT,
    street_post_directional=TEXT,
    street_suffix=TEXT,
    secondary_unit_designator=TEXT,
    secondary_unit_number=TEXT,
    address_vacancy_indicator=TEXT,
    throw_back_indicator=TEXT,
    seasonal_delivery_indicator=TEXT,
    dnd_indicator=TEXT,
    college_indicator=TEXT,
    college_start_suppression_date=DATE,
    college_end_suppression_date=DATE,
    address_style_flag=TEXT,
    simplify_address_count=LONG,
    drop_indicator=TEXT,
    delivery_point_usage_code=TEXT,
    dpbc_digit=LONG,
    dpbc_check_digit=LONG,
    update_date=DATE,
    file_release_date=DATE,
    override_file_release_date=DATE,
    county_num=LONG,
    county_name=TEXT,
    city_name=TEXT,
    state_code=TEXT,
    state_num=LONG,
    congressional_district_number=TEXT,
    owgm_indicator=TEXT,
    record_type_code=TEXT,
    address_key=LONG,
    address_type=LONG,
    delivery_point_type_code=TEXT,
    no_stat__new_growth=TEXT,
    no_stat__vacant=TEXT,
    no_stat__throwback=TEXT,
    no_stat__drop_apartments=TEXT,
    general_nostat_indicator=TEXT,
    filler=TEXT,
)
SNAPSHOTS = build_schema(SNAPSHOT_FIELDS, start_date=DATE, end_date=DATE)
ADDRESSES = select_fields(SNAPSHOTS, [KEY, *PERIOD, *ADDRESS_FIELDS])
STATES = select_fields(SNAPSHOTS, [*ADDRESSES.names, *STATE_COLUMNS, *CARRIED_COLUMNS])

# Sale export columns after renaming. Column order sets tie-breaking priority between versions of a sale.
SALE_FIELDS = build_schema(
    sale_id=LONG,
    parcel_id=TEXT,
    address=TEXT,
    sale_date=DATE,
    amt_sale_price=MONEY,
    grantor=TEXT,
    grantee=TEXT,
    liber_page=TEXT,
    term_of_sale=TEXT,
    sale_verification=TEXT,
    sale_instrument=TEXT,
    sale_number=LONG,
    pct_property_transferred=DOUBLE,
    is_multi_parcel_sale=TEXT,
    property_class_code=TEXT,
    property_class_description=TEXT,
    ecf_neighborhood=TEXT,
    neighborhood=TEXT,
    council_district=TEXT,
    zip_code=TEXT,
    street_number=TEXT,
    street_prefix=TEXT,
    street_name=TEXT,
    street_type=TEXT,
    unit_number=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
)
SALES = build_schema(SALE_FIELDS, start_date=DATE, end_date=DATE)

VIOLATION = build_schema(field_name=TEXT, raw_value=TEXT, expected_type=TEXT)
SNAPSHOT_QUARANTINE = build_schema(
    build_schema(line_id=LONG, file_path=TEXT, line_text=TEXT), VIOLATION
)
SALE_VIOLATIONS = build_schema(build_schema(record_id=LONG, file_path=TEXT), VIOLATION)

POINT = build_schema(x=DOUBLE, y=DOUBLE, srid=IntegerType())
GEOCODE_RESULTS = build_schema(
    StructType([StructField(KEY, LONG, nullable=False)]),
    latitude=DOUBLE,
    longitude=DOUBLE,
    geocode_method=TEXT,
    confidence=DOUBLE,
)
GEOCODES = build_schema(GEOCODE_RESULTS, geom=POINT)

GEOCODE_REQUEST = build_schema(**dict.fromkeys(REQUEST_FIELDS, TEXT))
GEOCODE_RESPONSE = build_schema(latitude=DOUBLE, longitude=DOUBLE, confidence=DOUBLE)
GEOCODE_CACHE = build_schema(
    build_schema(entry_id=LONG),
    GEOCODE_REQUEST,
    GEOCODE_RESPONSE,
    cached_at=TimestampNTZType(),
    origin=TEXT,
)
SERVICE_CALLS = build_schema(GEOCODE_REQUEST, GEOCODE_RESPONSE, error=TEXT)

LINKS = build_schema(
    address_key=LONG,
    address_house_number=TEXT,
    address_direction=TEXT,
    address_street_name=TEXT,
    address_street_type=TEXT,
    parcel_id=TEXT,
    parcel_house_number=TEXT,
    parcel_direction=TEXT,
    parcel_street_name=TEXT,
    parcel_street_type=TEXT,
    match_score=DOUBLE,
)

ADDRESS_MASTER = build_schema(
    select_fields(SNAPSHOTS, [KEY, *PERIOD]),
    vacant_now=BOOLEAN,
    latitude=DOUBLE,
    longitude=DOUBLE,
    geocode_method=TEXT,
    parcel_id=TEXT,
    last_sale_id=LONG,
    last_sale_date=DATE,
    last_sale_price=MONEY,
)

PARCEL_MASTER = build_schema(
    parcel_id=TEXT,
    addresses=LONG,
    owner=TEXT,
    owned_since=DATE,
    last_sale_id=LONG,
    last_sale_date=DATE,
    last_sale_price=MONEY,
    status=TEXT,
    vacant_since=DATE,
)

SALE_GEOCODES = build_schema(
    sale_id=LONG, latitude=DOUBLE, longitude=DOUBLE, geocode_method=TEXT
)

VACANCY_SKETCHES = build_schema(zip_code=TEXT, sketch=BinaryType(), start_date=DATE)

# Tables that the streaming jobs maintain.
LIVE_SNAPSHOTS = build_schema(build_schema(line_id=LONG), SNAPSHOTS)
LIVE_SALES = build_schema(SALES, record_id=LONG)
LIVE_ADDRESSES = build_schema(ADDRESSES, vacant_now=BOOLEAN)
LIVE_OBSERVATIONS = build_schema(STATES, key_bucket=LONG)
LIVE_STATES = build_schema(LIVE_OBSERVATIONS, batch_id=LONG)
LIVE_VACANCY_COUNTS = build_schema(
    start_date=DATE, zip_code=TEXT, addresses=LONG, vacant=LONG
)
