"""Exact string similarity joins.

Each join generates signatures (blocking keys) that any two similar strings must share, joins on them, and
verifies the candidate pairs. Strings with no common signature are never compared. Spark's size estimates
ignore the many signatures per string, so these joins use a sort-merge hint to prevent a broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platbook.functions.logic import bit_mask
from platbook.functions.text import is_one_edit_apart, trigrams
from platbook.operators.skew import skew_join

_FLOAT_TOLERANCE = 1e-9
_LONG_TEXT_THRESHOLD = 200


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with matching `keys` and a Levenshtein distance (`edits`) of at most `max_edits`.

    If a string is split into max_edits + 1 segments, any match contains at least one of them unchanged at a
    nearby offset (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    segments = range(max_edits + 1)

    def hash_segment(
        text_col: str, segment: int, length_diff: int = 0, shift: int = 0
    ) -> Column:
        length = F.length(text_col) - length_diff
        start, stop = (
            (length * boundary / len(segments)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return F.xxhash64(
            length,
            F.lit(segment),
            F.substring(text_col, start + shift + 1, stop - start),
        )

    probe_signatures = [
        hash_segment(left_col, segment, length_diff, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    probes = left.withColumn(
        "_signature", F.explode(F.array_distinct(F.array(*probe_signatures)))
    )
    index = right.withColumn(
        "_signature",
        F.explode(F.array(*(hash_segment(right_col, segment) for segment in segments))),
    )
    candidates = probes.join(index.hint("merge"), ["_signature", *keys]).drop(
        "_signature"
    )
    scored = candidates.withColumn(
        "edits", F.levenshtein(left_col, right_col, max_edits)
    )
    return scored.where(F.col("edits") >= 0).distinct()


def find_typo_pairs(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Return string pairs that differ by exactly one insertion, deletion, substitution or adjacent transposition.

    Uses symmetric deletion: such strings become equal after deleting at most one character from each. This
    stays selective even when thousands of strings share most of their words.
    """
    left_texts = _assign_text_ids(left, left_col, "a_id")
    right_texts = _assign_text_ids(right, right_col, "b_id")
    probes = left_texts.select(
        "a_id", F.explode(_typo_signatures(F.col(left_col))).alias("_signature")
    )
    index = right_texts.select(
        "b_id", F.explode(_typo_signatures(F.col(right_col))).alias("_signature")
    )
    candidates = probes.join(index.hint("merge"), "_signature").where(
        F.col("a_id") != F.col("b_id")
    )
    pairs = (
        candidates.select("a_id", "b_id")
        .distinct()
        .join(left_texts, "a_id")
        .join(right_texts, "b_id")
    )
    return pairs.where(is_one_edit_apart(F.col(left_col), F.col(right_col))).select(
        left_col, right_col
    )


def _assign_text_ids(df: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Deduplicate strings and assign each a hash ID, so long strings aren't repeated for every signature."""
    return df.select(text_col).distinct().withColumn(id_col, F.unhex(F.md5(text_col)))


def _typo_signatures(text: Column) -> Column:
    """Hash a string and its single-character deletions, or its two halves if its length makes that too slow."""
    length = F.length(text)

    def hash_deletion(position: Column) -> Column:
        return F.xxhash64(
            F.concat(
                F.left(text, position - 1), F.substring(text, position + 1, length)
            )
        )

    deletions = F.transform(F.sequence(F.lit(0), length), hash_deletion)
    # Size the halves to match a string of equal length or one shorter, leaving a gap for a transposition between them.
    halves = [
        F.xxhash64(slice_fn(text, ((length - gap) / 2).cast("int")))
        for slice_fn in (F.left, F.right)
        for gap in (1, 2)
    ]
    return F.array_union(
        F.when(length <= _LONG_TEXT_THRESHOLD, deletions).otherwise(F.array()),
        F.when(length >= _LONG_TEXT_THRESHOLD, F.array(*halves)).otherwise(F.array()),
    )


def trigram_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, threshold: float
) -> DataFrame:
    """Return string pairs whose trigram sets have a Jaccard `similarity` of at least `threshold`.

    Uses prefix filtering: with trigrams ordered rarest first, similar sets share one of their first few (Xiao,
    Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008). Each set is also hashed
    into a 64-bit bitmap. The Hamming distance between bitmaps is a lower bound on the number of differing
    trigrams, which prunes most candidates cheaply.
    """
    left_texts = _assign_text_ids(left, left_col, "a_id")
    right_texts = _assign_text_ids(right, right_col, "b_id")
    left_grams = left_texts.select(
        "a_id", F.explode(trigrams(F.col(left_col))).alias("_gram")
    )
    right_grams = right_texts.select(
        "b_id", F.explode(trigrams(F.col(right_col))).alias("_gram")
    )
    frequencies = right_grams.groupBy("_gram").count()
    probes = _select_prefix_trigrams(left_grams, frequencies, "a", threshold)
    index = _select_prefix_trigrams(right_grams, frequencies, "b", threshold)

    total_size = F.col("a_size") + F.col("b_size")
    hamming_distance = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits")))
    max_overlap = F.least(
        "a_remaining", "b_remaining", (total_size - hamming_distance) / 2
    )
    candidates = (
        probes.join(index.hint("merge"), "_gram")
        .where(
            max_overlap * (1 + threshold) >= threshold * total_size - _FLOAT_TOLERANCE
        )
        .select("a_id", "b_id", total_size.alias("_sizes"))
        .distinct()
    )
    overlap = F.size(
        F.array_intersect(trigrams(F.col(left_col)), trigrams(F.col(right_col)))
    )
    return (
        candidates.join(left_texts, "a_id")
        .join(right_texts, "b_id")
        .select(
            left_col,
            right_col,
            (overlap / (F.col("_sizes") - overlap)).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )


def _select_prefix_trigrams(
    grams: DataFrame, frequencies: DataFrame, side: str, threshold: float
) -> DataFrame:
    """Select each string's rarest trigrams, at least one of which must appear in any similar string.

    `{side}_remaining` counts the trigrams from the current one onward in rarest-first order.
    """
    text_window = Window.partitionBy(f"{side}_id")
    gram_mask = bit_mask(F.hash("_gram"))
    ranked = skew_join(grams, frequencies, ["_gram"]).select(
        *grams.columns,
        F.count("*").over(text_window).alias(f"{side}_size"),
        F.bit_xor(gram_mask).over(text_window).alias(f"{side}_bits"),
        F.row_number()
        .over(text_window.orderBy(F.desc("count"), "_gram"))
        .alias(f"{side}_remaining"),
    )
    return ranked.where(
        F.col(f"{side}_remaining")
        >= threshold * F.col(f"{side}_size") - _FLOAT_TOLERANCE
    )
