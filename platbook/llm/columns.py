"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(col_name: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(col_name, F.lit(WORD)), F.lit(0)).cast("long")


def sanitize_utf8(col_name: str) -> Column:
    """Cast the column to string and replace invalid UTF-8 with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def row_key(*content_cols: str) -> Column:
    """Build a compact join key from `doc_id` and a content hash, which works even with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("checksum"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
