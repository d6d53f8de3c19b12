"""Strict parsing of raw strings into typed values.

Spark's casts are too lenient for ingestion: they accept ' 7' as a number, 'NaN' as a double and
'2024' as a date. These expressions validate the format first and return null for malformed input.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date in yyyy-MM-dd, MM/dd/yyyy or one of `extra_formats`, returning null if it is invalid."""
    reordered = F.concat_ws(
        "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
    )
    iso_text = F.when(text.rlike(US_DATE_PATTERN), reordered).when(
        text.rlike(ISO_DATE_PATTERN), text
    )
    return F.coalesce(
        iso_text.try_cast("date"),
        *(F.try_to_date(text, pattern) for pattern in extra_formats)
    )


def parse_text(
    text: Column, data_type: DataType, extra_date_formats: Sequence[str] = ()
) -> Column:
    """Parse a string as `data_type`, returning null if it is invalid. Decimals round half up."""
    if isinstance(data_type, DateType):
        return parse_date(text, extra_date_formats)
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.coalesce(
            parse_date(text, extra_date_formats).cast(data_type),
            text.try_cast(data_type),
        )
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))
    return text.try_cast(data_type)
