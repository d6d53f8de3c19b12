"""Heuristic document quality filters, backed by a reusable metrics table.

Texts are scanned once to compute their metrics and set one bit per failed rule. A policy is a bitmask over those
bits, so evaluating another policy or running a rule ablation reads only the small metrics table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import (
    GOLDEN_GAMMA,
    SequenceHasher,
    interval_mask,
    run_start_mask,
)
from platbook.llm.batches import with_computed_columns
from platbook.llm.texts import LINE_FEED, Spans, Texts

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
BULLETS = "-*•‣◦▪·"

MEASUREMENTS = {
    "n_words": "stretches between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_bullet_lines": "lines that start with one of BULLETS",
    "n_ellipsis_lines": "lines that end in an ellipsis",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "decimal digits",
    "n_broken": "replacement characters left by failed decoding",
    "n_letter_words": "words with a letter",
    "top_word_count": "occurrences of the most frequent word",
    "n_stutters": "words equal to the word before",
}

# Failure condition per rule. A rule's bit is its position here, so append new rules to keep stored metrics valid.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_real_words": "100 * n_letter_words < 60 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "many_digits": "100 * n_digits > 40 * word_chars",
    "one_word_dominates": "100 * top_word_count > 30 * n_words",
    "bullet_list": "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines",
    "teaser_lines": "n_ellipsis_lines >= 3 AND 100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken > word_chars",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 20 * n_lines",
    "too_long": "n_words > 100000",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A set of rules that a document must pass. Bump the version when changing a published policy."""

    name: str
    version: int
    rules: Sequence[str]

    @property
    def label(self) -> str:
        return f"{self.name}-v{self.version}"

    def failures(self) -> Column:
        """Return `failure_bits` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(
            sum(RULE_BITS[rule] for rule in set(self.rules))
        )

    def keeps(self) -> Column:
        return self.failures() == 0


BASE_POLICY = QualityPolicy("base", 1, ("too_short", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard",
    1,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "few_real_words",
        "repeated_lines",
        "shouting",
        "many_digits",
        "one_word_dominates",
        "bullet_list",
        "teaser_lines",
        "broken_encoding",
        "stuttering",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict", 1, (*STANDARD_POLICY.rules, "some_repeated_lines", "too_long")
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `MEASUREMENTS` and `failure_bits` per input row. Persist the result to apply policies later.

    A null or empty text gets 0 for every metric and fails `too_short`. Texts are never truncated.
    Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    bits = (
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0).cast("long")
        for name, condition in RULES.items()
    )
    metrics = with_computed_columns(
        docs.select("doc_id", "text"), "text", schema, _measure
    ).drop("text")
    return metrics.withColumn(
        "failure_bits", reduce(lambda left, right: left.bitwiseOR(right), bits)
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add the `policy` label, the `kept` flag, and `failed_rules`, the names of the policy's rules that failed."""
    names = (
        F.when(policy.failures().bitwiseAND(RULE_BITS[rule]) != 0, rule)
        for rule in policy.rules
    )
    return metrics.withColumns(
        {
            "policy": F.lit(policy.label),
            "kept": policy.keeps(),
            "failed_rules": F.array_compact(F.array(*names)),
        }
    )


def compute_rule_ablations(metrics: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Count the documents that fail each rule, and the documents and words whose outcome depends on that rule alone.

    The latter would be recovered by removing the rule from the policy, or filtered out by adding it. The metrics
    are pre-aggregated by `failure_bits`. Empty input returns no rows.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = (
        F.struct(
            F.lit(name).alias("rule"),
            F.lit(name in policy.rules).alias("in_policy"),
            F.lit(bit).alias("bit"),
        )
        for name, bit in RULE_BITS.items()
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_only_failure = fails_rule & (
        policy.failures().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    return (
        bitmask_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", "in_policy")
        .agg(
            F.sum(F.when(fails_rule, F.col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(F.when(is_only_failure, F.col("docs")).otherwise(0)).alias(
                "decided_docs"
            ),
            F.sum(F.when(is_only_failure, F.col("words")).otherwise(0)).alias(
                "decided_words"
            ),
        )
    )


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    texts = Texts.as_code_points(column)
    words, alphabet = texts.words(), texts.alphabet()
    codes = texts.units.astype(np.intp)
    is_letter = np.char.isalpha(alphabet)[codes]
    return {
        "n_words": words.counts,
        "word_chars": words.total(words.ends - words.starts),
        "n_symbols": texts.count(np.isin(alphabet, list(SYMBOLS))[codes]),
        "n_letters": texts.count(is_letter),
        "n_capitals": texts.count(np.char.isupper(alphabet)[codes] & is_letter),
        "n_digits": texts.count(np.char.isdecimal(alphabet)[codes]),
        "n_broken": texts.count(texts.units == 0xFFFD),
        "n_letter_words": words.total(np.logical_or.reduceat(is_letter, words.starts)),
        **_measure_repeats(texts, words),
        **_measure_lines(texts, words),
    }


def _measure_repeats(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    hashes = _hashes_per_text(texts, words)
    starts = words.windows(REPEAT_WINDOW)
    repeat_starts = starts[
        _occurrences(SequenceHasher(hashes)(starts, starts + REPEAT_WINDOW)) > 1
    ]
    top_word_count = np.zeros(len(words.counts), np.int64)
    np.maximum.at(top_word_count, words.owners, _occurrences(hashes))
    return {
        "n_repeat_words": words.total(
            interval_mask(len(hashes), repeat_starts, repeat_starts + REPEAT_WINDOW)
        ),
        "top_word_count": top_word_count,
        "n_stutters": words.total(~run_start_mask(hashes)),
    }


def _measure_lines(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(texts.units != LINE_FEED)
    first_word, end_word = np.searchsorted(words.starts, (lines.starts, lines.ends))
    has_word = first_word < end_word
    lines = lines.where(has_word)
    first_char = texts.units[words.starts[first_word[has_word]]]
    last_chars = texts.units.take(
        words.ends[end_word[has_word] - 1, None] - (1, 2, 3), mode="wrap"
    )
    is_duplicate = np.ones(len(lines.starts), bool)
    is_duplicate[np.unique(_hashes_per_text(texts, lines), return_index=True)[1]] = (
        False
    )
    return {
        "n_lines": lines.counts,
        "n_dup_lines": lines.total(is_duplicate),
        "n_bullet_lines": lines.total(np.isin(first_char, [*map(ord, BULLETS)])),
        "n_ellipsis_lines": lines.total(
            (last_chars[:, 0] == ord("…")) | (last_chars == ord(".")).all(axis=1)
        ),
    }


def _hashes_per_text(texts: Texts, spans: Spans) -> np.ndarray:
    """Hash each span, salted with its text index so that only equal spans within the same text share a hash."""
    return texts.hashes(spans) + spans.owners.astype(np.uint64) * GOLDEN_GAMMA


def _occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
