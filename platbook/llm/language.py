"""Compression-based language identification: predict the language whose context tree gives the shortest code.

Training counts byte n-grams across the cluster. Prediction is a single pass with no shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platbook.llm.arrays import lengths_to_offsets
from platbook.llm.batches import split_batches, with_computed_columns
from platbook.llm.columns import sanitize_utf8
from platbook.llm.context_tree import MAX_ORDER, ContextTree
from platbook.llm.texts import SPACE, Texts

UNDETERMINED = "und"

# The node budget is split at most this many ways. Beyond that the model grows, so rare labels can't shrink every tree.
MAX_SHARES = 500

# ASCII digits, punctuation and control characters carry little language signal, so map them to a space.
_BYTE_FOLD_TABLE = np.array(
    [byte if byte > 0x7F or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees and labelled document counts."""

    order: int
    trees: Mapping[str, ContextTree]
    documents: Mapping[str, int]

    def predict(self, column: pa.Array) -> dict[str, pa.Array]:
        lang = np.full(len(column), UNDETERMINED, object)
        score = np.zeros(len(column))
        bits_per_byte = np.zeros(len(column))
        has_letter = pc.match_substring_regex(column, r"\pL").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.trees)
        if is_scorable.any():
            languages = sorted(self.trees)
            ngrams, offsets = _extract_byte_ngrams(
                column.filter(has_letter), self.order
            )
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams = encoded.dictionary.to_numpy()
            ngram_indices = encoded.indices.to_numpy().astype(np.intp)
            # Score one language at a time so working memory doesn't grow with the number of languages.
            best_index, (best_bits, normalizer) = np.zeros(
                is_scorable.sum(), np.intp
            ), np.zeros((2, is_scorable.sum()))
            min_cost = np.full(len(best_index), np.inf)
            for index, language in enumerate(languages):
                bits = np.add.reduceat(
                    self.trees[language].code_lengths(unique_ngrams)[ngram_indices],
                    offsets[:-1],
                )
                cost = bits - np.log2(self.documents[language])
                is_better = cost < min_cost
                new_min = np.minimum(cost, min_cost)
                best_index[is_better], best_bits[is_better] = index, bits[is_better]
                normalizer = normalizer * np.exp2(new_min - min_cost) + np.exp2(
                    new_min - cost
                )
                min_cost = new_min
            lang[is_scorable] = np.array(languages, object)[best_index]
            score[is_scorable] = 1 / normalizer
            bits_per_byte[is_scorable] = best_bits / np.diff(offsets)
        return {
            "lang_pred": pa.array(lang),
            "score": pa.array(score),
            "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
        }


def fit_language_model(
    labelled_df: DataFrame,
    order: int = 3,
    rows_per_language: int = 4_000,
    max_nodes: int = 2_000_000,
) -> LanguageModel:
    """Fit a model on (text, lang) rows, ignoring rows that contain a null or are labelled 'und'.

    Every label is trained on a hash-based sample of up to roughly `rows_per_language` distinct texts. Duplicate
    texts affect neither the sample nor the trees. Each tree is pruned to its most frequent nodes (about 50 bytes
    each), with an equal share of `max_nodes` as its budget, but at least `max_nodes // MAX_SHARES`. Rarer contexts
    are encoded with escapes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}.")
    train_df = labelled_df.select(F.col("lang").cast("string"), "text").where(
        F.col("lang") != UNDETERMINED
    )
    train_df = train_df.withColumn("text", sanitize_utf8("text"))
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    lang_counts = (
        train_df.groupBy("lang")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(text_hash).alias("n_texts"))
        .toArrow()
    )
    doc_counts = dict(
        zip(lang_counts["lang"].to_pylist(), lang_counts["n_rows"].to_pylist())
    )
    if not doc_counts:
        return LanguageModel(order, {}, {})

    with_counts_df = train_df.join(
        F.broadcast(labelled_df.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sample_df = with_counts_df.where(
        F.pmod(text_hash, F.greatest("n_texts", F.lit(1))) < rows_per_language
    )
    nodes_df = _count_nodes(sample_df.select("lang", "text").distinct(), order)
    # Break count ties in favour of the shorter node, so a retained node's suffix is never pruned.
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "node")
    )
    nodes_per_language = max(max_nodes // min(len(doc_counts), MAX_SHARES), 1)
    top_nodes = (
        nodes_df.withColumn("rank", rank)
        .where(F.col("rank") <= nodes_per_language)
        .toArrow()
    )
    trees = {}
    for language in pc.unique(top_nodes["lang"]).to_pylist():
        lang_nodes = top_nodes.filter(pc.equal(top_nodes["lang"], language))
        trees[language] = ContextTree(
            lang_nodes["node"].to_numpy(), lang_nodes["count"].to_numpy(), order
        )
    return LanguageModel(order, trees, doc_counts)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its posterior probability `score`, and its code length in `bits_per_byte`.

    Uses only the `text` column, untruncated, ignoring case, digits and ASCII punctuation. Texts that are null or
    contain no letters get 'und', a score of 0 and null `bits_per_byte`, as do all texts if the model is empty.
    Ties are broken alphabetically. Rows are scored independently.
    """
    return with_computed_columns(
        docs_df,
        "text",
        "lang_pred string, score double, bits_per_byte double",
        model.predict,
    )


def filter_identified_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the model's languages, with their columns unchanged.

    A row is dropped if its prediction is 'und', its score is below `min_score`, or the best tree needs more than
    `max_bits_per_byte`. The default limit drops text that doesn't compress at all, such as an unseen script.
    """
    scored_df = identify_languages(
        docs_df.select(F.struct("*").alias("row"), "text"), model
    )
    return scored_df.where(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") <= max_bits_per_byte)
    ).select("row.*")


def _count_nodes(sample_df: DataFrame, order: int) -> DataFrame:
    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for language in pc.unique(batch["lang"]):
                ngrams, _ = _extract_byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                )
                unique_ngrams, counts = pc.value_counts(ngrams).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": unique_ngrams,
                        "count": counts,
                    }
                )

    total_count = F.sum("count").alias("count")
    ngrams_df = (
        sample_df.mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(total_count)
    )
    sentinel_bits = (1 << 8 * length for length in range(1, order + 2))
    suffixes = F.array(
        *(
            F.col("gram").bitwiseAND(sentinel - 1) + sentinel
            for sentinel in sentinel_bits
        )
    )
    return (
        ngrams_df.withColumn("node", F.explode(suffixes))
        .groupBy("lang", "node")
        .agg(total_count)
    )


def _extract_byte_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of the normalized texts (each byte plus `order` preceding bytes) and per-text offsets."""
    texts = Texts.as_bytes(pc.utf8_lower(column))
    normalized = _BYTE_FOLD_TABLE.take(texts.units)
    in_word = normalized != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    lengths = texts.count(keep_mask)
    offsets = lengths_to_offsets(lengths)
    # Left-pad each text with spaces so its first contexts don't include bytes from the previous text.
    padded = np.insert(normalized[keep_mask], np.repeat(offsets[:-1], 7), SPACE)
    window_starts = np.arange(offsets[-1]) + np.repeat(
        7 * np.arange(len(lengths)), lengths
    )
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))
    return (
        byte_windows[window_starts].astype(np.int64) & ((1 << 8 * (order + 1)) - 1),
        offsets,
    )
