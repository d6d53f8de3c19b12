"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

# Null, empty, blank, a single word, unusual whitespace, non-ASCII scripts, and a text longer than one chunk.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "a\u00a0b \x1c \u2028 \x00 c\r\nc\r\n\n",
    "İstanbul STRASSE ß 漢字 🙂🙂 ١٢٣",
    " ".join(f"long{number}" for number in range(130_000)),
]

# Names of the operators' internal temporary columns.
CONFLICTING_COLUMN_NAMES = "row key _salt _digest offset bucket draw content copy copies count node parent hub size stream".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text, ...) with extra columns to expose name collisions."""
    docs = create_dataframe(
        spark,
        "doc_id long, text string" + (f", {extra_schema}" if extra_schema else ""),
        rows,
    )
    extra_cols = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES} | {
        "a.b": F.create_map(F.lit("k"), F.lit(1))
    }
    return docs.withColumns(extra_cols).repartition(3)
