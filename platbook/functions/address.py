"""Column expressions for filtering, formatting and standardizing street addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platbook.functions.text import normalize_whitespace

# Standard postal abbreviations.
DIRECTIONS = {"NORTH": "N", "SOUTH": "S", "EAST": "E", "WEST": "W"}
STREET_TYPES = {
    "STREET": "ST",
    "AVENUE": "AVE",
    "ROAD": "RD",
    "DRIVE": "DR",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "LANE": "LN",
    "PLACE": "PL",
}

# The street name that the address feed uses for PO boxes.
PO_BOX = "PO BOX"

STANDARD_PARTS = ("house_number", "direction", "street_name", "street_type")

_DIRECTION_PATTERN = "|".join([*DIRECTIONS, *DIRECTIONS.values()])
_STREET_TYPE_PATTERN = "|".join([*STREET_TYPES, *STREET_TYPES.values()])

# One capture group per entry in STANDARD_PARTS. A direction or street type is only captured if a street name
# remains, so '7 NORTH ST' and '5 COURT' keep NORTH and COURT as their street names.
_ADDRESS_LINE_PATTERN = (
    r"(?s)^(?:([0-9]+[A-Z]?)(?: |\z))?+"
    rf"(?:({_DIRECTION_PATTERN}) (?!(?:{_STREET_TYPE_PATTERN})\z))?"
    r"(.*?)"
    rf"(?: ({_STREET_TYPE_PATTERN}))?\z"
)


def is_street_address(street_name: Column | str = "street_name") -> Column:
    """Return false for PO boxes and null street names, and true otherwise."""
    return F.isnotnull(street_name) & (F.trim(street_name) != PO_BOX)


def is_in_city(city: str, city_name: Column | str = "city_name") -> Column:
    return F.upper(F.trim(city_name)) == city.upper()


def build_address_line(*parts: Column | str, separator: str = " ") -> Column:
    """Concatenate the non-null parts into one address line."""
    return F.concat_ws(separator, *parts)


def house_number_value(house_number: Column) -> Column:
    """Cast a house number of one to nine digits to long. Anything else, such as '12A' or '12 1/2', becomes null."""
    return F.when(house_number.rlike(r"^[0-9]{1,9}\z"), house_number.try_cast("long"))


def normalize_address_line(line: Column) -> Column:
    """Uppercase an address line, remove periods and commas, and normalize whitespace."""
    return normalize_whitespace(F.regexp_replace(F.upper(line), "[.,]", ""))


def abbreviate(word: Column, abbreviations: dict[str, str]) -> Column:
    lookup_map = F.map_from_arrays(
        F.lit(list(abbreviations)), F.lit(list(abbreviations.values()))
    )
    return F.coalesce(F.try_element_at(lookup_map, word), word)


def split_address_line(line: Column) -> list[Column]:
    """Parse an address line into the four `STANDARD_PARTS`, using '' for missing parts.

    Parts are standardized: '12 East Maple Street' and '12 E. MAPLE ST' both yield 12, E, MAPLE, ST.
    """
    normalized = normalize_address_line(line)
    number, direction, name, street_type = (
        F.regexp_extract(normalized, _ADDRESS_LINE_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    parts = (
        number,
        direction.substr(1, 1),
        name,
        abbreviate(street_type, STREET_TYPES),
    )
    return [part.alias(col_name) for part, col_name in zip(parts, STANDARD_PARTS)]
