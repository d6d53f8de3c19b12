"""Boolean, arithmetic and bitwise helpers for column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns)


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(position, 64))
