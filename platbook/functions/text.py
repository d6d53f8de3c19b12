"""Column expressions for normalizing, tokenizing and comparing text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def cleaned(text: Column | str) -> Column:
    """Normalize text for comparison: trim spaces, uppercase, and replace null with ''."""
    return F.coalesce(F.upper(F.trim(text)), F.lit(""))


def clean_columns(*names: str) -> list[Column]:
    return [cleaned(name).alias(name) for name in names]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def has_text(text: Column) -> Column:
    """Check whether the text contains anything other than ASCII whitespace."""
    return text.rlike(r"\S")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text after padding it with one space at each end."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?s)(?=(...))."), 1))


def is_one_edit_apart(a: Column, b: Column) -> Column:
    """Check whether two strings differ by exactly one insertion, deletion, substitution or adjacent transposition."""
    char_pairs = F.arrays_zip(F.split(a, "").alias("a"), F.split(b, "").alias("b"))
    indexed_pairs = F.transform(
        char_pairs, lambda pair, position: pair.withField("position", position)
    )
    mismatches = F.filter(indexed_pairs, lambda pair: ~pair["a"].eqNullSafe(pair["b"]))
    first = F.get(mismatches, 0)
    transposed = F.struct(
        first["b"].alias("a"),
        first["a"].alias("b"),
        (first["position"] + 1).alias("position"),
    )
    return (F.levenshtein(a, b, 1) == 1) | (mismatches == F.array(first, transposed))
