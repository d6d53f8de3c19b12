"""Column expressions for calendar quarters. A quarter is represented by its start date."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quarter_of(day: Column | str) -> Column:
    return F.trunc(day, "quarter")


def first_quarter_from(day: Column | str) -> Column:
    """Return the first quarter that starts on or after `day`."""
    return F.add_months(quarter_of(F.date_sub(day, 1)), 3)


def quarter_number(day: Column | str) -> Column:
    """Return a sequential index that increases by one each quarter."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_from_number(number: Column) -> Column:
    """Convert a `quarter_number` index back to the quarter's start date."""
    return F.make_date(F.floor(number / 4), F.pmod(number, 4) * 3 + 1, F.lit(1))


def last_day_of_quarter(quarter: Column) -> Column:
    return F.date_sub(F.add_months(quarter, 3), 1)


def quarters_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of quarters from the one containing `start_date` through the one containing `end_date`."""
    return F.sequence(
        quarter_of(start_date), quarter_of(end_date), F.expr("INTERVAL 3 MONTHS")
    )
