"""Geocode addresses from the cache, falling back to a resolver for cache misses."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.address import (
    build_address_line,
    house_number_value,
    is_street_address,
)
from platbook.functions.geo import make_point
from platbook.functions.logic import all_of
from platbook.functions.text import cleaned, clean_columns
from platbook.operators.ranges import RangeIndex
from platbook.operators.ranking import first_per_group
from platbook.operators.skew import skew_join
from platbook.operators.validation import SchemaValidation
from platbook.schemas import (
    GEOCODE_RESPONSE,
    GEOCODE_RESULTS,
    KEY,
    POINT,
    REQUEST_FIELDS,
)
from platbook.transforms.addresses import drop_null_keys

# Values of geocode_method.
CACHE = "cache"
RESOLVER = "resolver"
UNRESOLVED = "unresolved"

# Takes distinct requests and returns those it can geocode, with latitude, longitude and confidence. A request
# returned with a non-null `error` stays pending; one that isn't returned is unresolved.
Resolver = Callable[[DataFrame], DataFrame]

# Maps each request field to its source columns in the address table.
ADDRESS_REQUEST_MAPPING = {
    "house_number": ["street_num"],
    "street_name": ["street_pre_directional", "street_name", "street_post_directional"],
    "street_type": ["street_suffix"],
    "city": ["city_name"],
    "state_code": ["state_code"],
    "zip_code": ["zip_code"],
}


def is_located() -> Column:
    return F.isnotnull("latitude") & F.isnotnull("longitude")


def _geocode_method(method: str) -> Column:
    return F.when(is_located(), method).otherwise(UNRESOLVED)


def filter_street_addresses(addresses: DataFrame) -> DataFrame:
    """Return the addresses eligible for geocoding: street addresses with a non-null key."""
    return drop_null_keys(addresses).where(is_street_address())


def build_requests(
    df: DataFrame,
    field_mapping: Mapping[str, Sequence[str]],
    key: str = KEY,
    separator: str = " ",
) -> DataFrame:
    """Return each row's key and cleaned request. `field_mapping` lists the columns to concatenate for each field."""
    request_columns = [
        cleaned(build_address_line(*field_mapping[field], separator=separator)).alias(
            field
        )
        for field in REQUEST_FIELDS
    ]
    return df.select(key, *request_columns)


def build_address_requests(addresses: DataFrame) -> DataFrame:
    return build_requests(filter_street_addresses(addresses), ADDRESS_REQUEST_MAPPING)


def get_latest_cache_entries(cache: DataFrame) -> DataFrame:
    """Return the latest successful cache entry for each cleaned request."""
    successful = cache.where(is_located()).select(
        "entry_id",
        *clean_columns(*REQUEST_FIELDS),
        *GEOCODE_RESPONSE.names,
        "cached_at",
    )
    return first_per_group(
        successful, REQUEST_FIELDS, [F.desc("cached_at"), F.desc("entry_id")]
    )


def get_matching_cache_entries(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the cache entries that match any of the requests."""
    return cache.withColumns({field: cleaned(field) for field in REQUEST_FIELDS}).join(
        requests, list(REQUEST_FIELDS), "left_semi"
    )


def look_up_in_cache(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Add the cached response, if any, and geocode_method to each request."""
    responses = get_latest_cache_entries(cache).select(
        *REQUEST_FIELDS, *GEOCODE_RESPONSE.names
    )
    return skew_join(requests, responses, REQUEST_FIELDS).withColumn(
        "geocode_method", _geocode_method(CACHE)
    )


def find_cache_misses(requests: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the distinct requests with no successful cache entry, with the number of `addresses` for each."""
    request_counts = requests.groupBy(*REQUEST_FIELDS).agg(
        F.count("*").alias("addresses")
    )
    cached_requests = (
        cache.where(is_located()).select(*clean_columns(*REQUEST_FIELDS)).distinct()
    )
    return request_counts.join(cached_requests, list(REQUEST_FIELDS), "left_anti")


def resolve_misses(cache_results: DataFrame, resolver: Resolver) -> DataFrame:
    """Resolve the cache misses in the result of `look_up_in_cache`, sending each distinct request only once."""
    misses = cache_results.where(~is_located()).drop(*GEOCODE_RESPONSE.names)
    responses = SchemaValidation(
        resolver(misses.select(*REQUEST_FIELDS).distinct()), GEOCODE_RESPONSE
    ).strict()
    resolved = skew_join(misses, responses, REQUEST_FIELDS).withColumn(
        "geocode_method", _geocode_method(RESOLVER)
    )
    if "error" in responses.columns:
        resolved = resolved.where(F.isnull("error"))
    return cache_results.where(is_located()).unionByName(
        resolved.select(*cache_results.columns)
    )


def index_streets(street_ranges: DataFrame) -> RangeIndex:
    """Index house-number ranges by street, keeping only those with coordinates at both endpoints."""
    street_keys = ["street_name", "street_type", "zip_code"]
    endpoint_columns = [
        "from_latitude",
        "from_longitude",
        "to_latitude",
        "to_longitude",
    ]
    ranges = street_ranges.where(all_of(map(F.isnotnull, endpoint_columns))).select(
        "range_id",
        *clean_columns(*street_keys),
        "from_number",
        "to_number",
        *endpoint_columns,
        "confidence",
    )
    return RangeIndex.of(ranges, street_keys, "from_number", "to_number", "range_id")


def locate_on_ranges(requests: DataFrame, streets: RangeIndex) -> DataFrame:
    """Geocode each request by interpolating along the narrowest range on its street that contains its house number.

    Adds the interpolated coordinates and the range's confidence and range_id, all null if no range matches.
    """
    parsed = requests.withColumn("number", house_number_value(F.col("house_number")))
    lookup_keys = parsed.select(*streets.keys, "number").distinct()
    matches = streets.narrowest(lookup_keys, "number")

    low = F.col("from_number").cast("double")
    high = F.col("to_number").cast("double")
    fraction = F.coalesce(F.try_divide(F.col("number") - low, high - low), F.lit(0.5))
    coordinates = [
        (
            F.col(f"from_{axis}")
            + fraction * (F.col(f"to_{axis}") - F.col(f"from_{axis}"))
        ).alias(axis)
        for axis in ("latitude", "longitude")
    ]
    interpolated = matches.select(
        *lookup_keys.columns, *coordinates, "confidence", "range_id"
    )
    return skew_join(parsed, interpolated, lookup_keys.columns).drop("number")


def build_range_resolver(street_ranges: DataFrame) -> Resolver:
    """Build an offline resolver from street ranges. The index is built once and reused across calls."""
    return partial(locate_on_ranges, streets=index_streets(street_ranges))


def geocode_from_cache(addresses: DataFrame, cache: DataFrame) -> DataFrame:
    return look_up_in_cache(build_address_requests(addresses), cache).select(
        *GEOCODE_RESULTS.names
    )


def geocode_by_street_range(
    addresses: DataFrame, street_ranges: DataFrame
) -> DataFrame:
    geocoded = locate_on_ranges(
        build_address_requests(addresses), index_streets(street_ranges)
    )
    return geocoded.withColumn("geocode_method", _geocode_method(RESOLVER)).select(
        *GEOCODE_RESULTS.names, "range_id"
    )


def lacks_point() -> Column:
    return F.isnull("geom") & is_located()


def with_points(geocodes: DataFrame) -> DataFrame:
    """Populate geom for rows with coordinates, adding the column if needed. Existing points are preserved."""
    existing_geom = (
        F.col("geom") if "geom" in geocodes.columns else F.lit(None).cast(POINT)
    )
    return geocodes.withColumn(
        "geom",
        F.coalesce(existing_geom, make_point(F.col("longitude"), F.col("latitude"))),
    )


def flatten_points(geocodes: DataFrame) -> DataFrame:
    """Flatten geom into geom_x, geom_y and geom_srid, for tools that cannot read nested columns."""
    return geocodes.withColumns(
        {f"geom_{field}": F.col("geom")[field] for field in POINT.names}
    ).drop("geom")


def geocode_coverage(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Count excluded, pending, located and failed addresses per zip code, with the mean confidence of those located."""
    results = geocodes.select(KEY, is_located().alias("located"), "confidence")
    outcome = (
        F.when(~is_street_address(), "excluded")
        .when(F.isnull("located"), "pending")
        .when(F.col("located"), "located")
        .otherwise("failed")
    )
    outcomes = "excluded", "pending", "located", "failed"
    has_valid_confidence = (F.col("outcome") == "located") & F.col(
        "confidence"
    ).between(0, 1)
    return (
        drop_null_keys(addresses)
        .join(results, KEY, "left")
        .withColumn("outcome", outcome)
        .groupBy("zip_code")
        .agg(
            F.count("*").alias("addresses"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in outcomes),
            F.avg(F.when(has_valid_confidence, F.col("confidence"))).alias(
                "mean_confidence"
            ),
        )
    )
