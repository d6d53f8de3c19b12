"""Substring deduplication using difference-cover anchors.

Given a difference cover D modulo v, any two word positions have a common shift below v that maps both into D.
Any two identical windows of w words therefore share an anchor: w - v + 1 words at the same offset in both windows,
starting at a cover position in both documents. Only anchors are hashed and shuffled, 4 in 13 positions by default.

Each anchor is shuffled with a hash of its context, the words of all windows containing it. After grouping by anchor:

- an occurrence whose entire context appeared earlier is a duplicate, and that context is removed;
- occurrences with different contexts lie at a match boundary. They are extended to full windows, which are
  compared in a second, much smaller shuffle;
- a unique anchor needs no further processing.

No candidate pairs are generated. Tasks resolve what they can before and after the shuffle and forward at most two
unresolved occurrences per anchor, so even a passage in a third of all documents doesn't cause skew. Occurrences
and results are packed into binary payloads, one per target partition, and results are joined back as one row of
spans per document, so Spark never has to shuffle or sort a row per word.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.llm.arrays import (
    SequenceHasher,
    lengths_to_offsets,
    interval_mask,
    duplicate_run_mask,
    run_min_mask,
    run_start_mask,
    ranges,
    run_start_indices,
    splitmix64,
    stable_argsort,
)
from platbook.llm.batches import split_batches, map_in_arrow_buffered
from platbook.llm.columns import sanitize_utf8
from platbook.llm.texts import SPACE, Spans, Texts

# Each task splits its occurrences into buckets sized by input text volume, and resolves new occurrences in chunks.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
OCCURRENCES_AT_ONCE = 400_000
BUCKETS_PER_TASK = 4

# The `mark` field is encoded as 4 * word position + one of these status codes.
_OPEN, _COPY, _EXTEND = 0, 1, 2

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("context", "<u8"),
        ("anchor", "<u8"),
        ("key", "<i8"),
        ("variant", "<i4"),
        ("mark", "<u4"),
    ]
)
# The bucket replaces half of the anchor's bits. Mixed endianness groups zero bytes to improve shuffle compression.
_SHUFFLE_DTYPE = np.dtype(
    [
        ("context", "<u8"),
        ("anchor", "<u4"),
        ("key", "<i8"),
        ("variant", "<i4"),
        ("mark", ">u4"),
    ]
)
_VERDICT_DTYPE = np.dtype([("key", "<i8"), ("variant", "<i4"), ("mark", ">u4")])
_DOCUMENT_KEYS = ["key", "variant"]
_PAYLOAD_SCHEMA = "home int, content binary"
_SPANS_TYPE = "array<struct<start: long, end: long>>"

_ResolveFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class DifferenceCover:
    """Residues whose pairwise differences give every residue modulo `period`."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            != self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}."
            )

    def positions(self, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cover positions below each limit, as parallel arrays of limit index and position."""
        residues = np.unique(np.mod(self.residues, self.period))
        periods = -(-limits // self.period)
        positions = (ranges(0, periods)[:, None] * self.period + residues).ravel()
        limit_indices = np.repeat(np.arange(len(limits)), periods * len(residues))
        in_bounds = positions < limits[limit_indices]
        return limit_indices[in_bounds], positions[in_bounds]


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove all words of any window that already occurred under a smaller `doc_id` or earlier in the same text.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the `removed` ranges of word positions, and
    `text`, the remaining words joined by one space. Windows are taken from the original input and compared by a hash
    of at least 96 bits. The cover's period must not exceed `window`; anchors shorter than about six words are slow.

    A null or empty text has no words and yields ''. Texts are never truncated. Rows with duplicate ids are
    ordered by a hash of their text, rows with the same id and text get the same result, and null ids sort last.
    Other columns are ignored.
    """
    if cover.period > window:
        raise ValueError("The cover's period must not exceed the window.")
    scanner = _PassageScanner(window, cover)
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    text_bytes, has_duplicate_ids = docs.agg(
        F.sum(F.octet_length("text")), F.count("*") > F.count_distinct(key)
    ).first()
    variant = F.hash("text") if has_duplicate_ids else F.lit(0)
    keyed = docs.select(
        F.col("doc_id").cast("long"),
        key.alias("key"),
        variant.alias("variant"),
        sanitize_utf8("text").alias("text"),
    )
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        (text_bytes or 0) // (BUCKETS_PER_TASK * TEXT_BYTES_PER_BUCKET),
        shuffle_partitions,
    )

    def find_match_spans(
        df: DataFrame, suffix: str, extract_fn: Callable, resolve_fn: _ResolveFn
    ) -> DataFrame:
        spans = _group_by_document(
            _shuffle_by_anchor(df, extract_fn, resolve_fn, n_partitions),
            cover.period,
            n_partitions,
        )
        span_cols = (
            F.col(status).alias(f"{status}_{suffix}")
            for status in ("copied", "diverging")
        )
        # Spans are much smaller than the texts. A shuffle hash join lets the texts stream through without a sort.
        return spans.select(
            F.struct(*_DOCUMENT_KEYS).alias("document"), *span_cols
        ).hint("shuffle_hash")

    # Both later passes read the same columns of this join, so Spark shuffles the texts only once.
    anchor_spans = find_match_spans(keyed, "anchors", scanner.anchors, _resolve_anchors)
    with_anchors = keyed.withColumn("document", F.struct(*_DOCUMENT_KEYS)).join(
        anchor_spans, "document", "left"
    )
    to_extend = with_anchors.withColumn(
        "text", F.when(F.size("diverging_anchors") > 0, F.col("text"))
    )
    with_windows = with_anchors.join(
        find_match_spans(to_extend, "windows", scanner.extensions, _resolve_windows),
        "document",
        "left",
    )

    def remove_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scanner.cut, split_batches(batches))

    return map_in_arrow_buffered(
        with_windows,
        remove_passages,
        f"doc_id long, n_words long, n_removed long, removed {_SPANS_TYPE}, text string",
    )


@dataclass(frozen=True)
class _PassageScanner:
    """Anchor extraction, window extension and removal passes over a batch. Word indices are relative to the batch."""

    window: int
    cover: DifferenceCover

    def anchors(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.as_bytes(batch["text"])
        words = texts.words()
        anchor_length = self.window - self.cover.period + 1
        row_indices, positions = self.cover.positions(
            np.where(words.counts >= self.window, words.counts - anchor_length + 1, 0)
        )
        starts = words.bounds[row_indices] + positions
        context_starts, context_ends = self._context(words, row_indices, starts, starts)
        hasher = SequenceHasher(texts.hashes(words))
        context_hashes = hasher(context_starts, context_ends) + (
            starts - context_starts
        ).astype(np.uint64)
        return _occurrences(
            batch,
            row_indices,
            positions,
            hasher(starts, starts + anchor_length),
            context_hashes,
        )

    def extensions(self, batch: pa.RecordBatch) -> np.ndarray:
        texts = Texts.as_bytes(batch["text"])
        words = texts.words()
        row_indices, *anchor_bounds = _span_word_bounds(
            words, batch["diverging_anchors"]
        )
        context_starts, context_ends = self._context(words, row_indices, *anchor_bounds)
        lengths = np.maximum(context_ends - context_starts, 0)
        word_indices = ranges(context_starts, lengths)
        contexts = Spans(
            words.starts[word_indices],
            words.ends[word_indices],
            lengths_to_offsets(lengths),
        )
        starts = contexts.windows(self.window)
        hashes = texts.hashes(contexts)
        row_indices = row_indices[contexts.owners[starts]]
        hashers = SequenceHasher(hashes), SequenceHasher(
            hashes, base=0xA0761D6478BD642D
        )
        hash_halves = (hasher(starts, starts + self.window) for hasher in hashers)
        return _occurrences(
            batch,
            row_indices,
            word_indices[starts] - words.bounds[row_indices],
            *hash_halves,
        )

    def cut(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = Texts.as_bytes(batch["text"])
        words = texts.words()
        is_removed = interval_mask(
            len(words.starts),
            *self._context(words, *_span_word_bounds(words, batch["copied_anchors"])),
        )
        _, first, last = _span_word_bounds(words, batch["copied_windows"])
        is_removed |= interval_mask(len(is_removed), first, last + self.window)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.total(is_removed),
                "removed": _mask_to_spans(words, is_removed),
                "text": _join_words(texts, words.where(~is_removed)),
            }
        )

    def _context(
        self, words: Spans, row_indices: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range covered by the windows around each span of anchors from `first` to `last`."""
        start = np.maximum(first - self.cover.period + 1, words.bounds[row_indices])
        return start, np.minimum(last + self.window, words.bounds[row_indices + 1])


def _occurrences(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    positions: np.ndarray,
    anchor_hashes: np.ndarray,
    context_hashes: np.ndarray,
) -> np.ndarray:
    records = np.empty(len(row_indices), _OCCURRENCE_DTYPE)
    records["anchor"], records["context"], records["mark"] = (
        anchor_hashes,
        context_hashes,
        4 * positions + _OPEN,
    )
    for name in _DOCUMENT_KEYS:
        records[name] = batch[name].to_numpy()[row_indices]
    return records


def _span_word_bounds(
    words: Spans, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index and the indices of its first and last word."""
    row_indices = np.repeat(
        np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        words.bounds[row_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )
    return row_indices, starts, ends - 1


def _positions_to_spans(
    row_indices: np.ndarray, positions: np.ndarray, n_rows: int, max_gap: int = 1
) -> pa.ListArray:
    """Merge each row's positions at most `max_gap` apart into half-open spans. Input must be sorted by row and position."""
    is_start = run_start_mask(row_indices)
    is_start[1:] |= np.diff(positions) > max_gap
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices[is_start], np.arange(n_rows + 1)), spans
    )


def _mask_to_spans(words: Spans, mask: np.ndarray) -> pa.ListArray:
    word_indices = np.flatnonzero(mask)
    row_indices = words.owners[word_indices]
    return _positions_to_spans(
        row_indices, word_indices - words.bounds[row_indices], len(words.counts)
    )


def _join_words(texts: Texts, words: Spans) -> pa.Array:
    has_next_word = np.roll(~run_start_mask(words.owners), -1)
    ends = words.ends + has_next_word
    bounds = lengths_to_offsets(ends - words.starts)
    is_boundary = np.zeros(len(texts.units), bool)
    is_boundary[words.starts] = True
    is_boundary[ends] ^= True
    content = texts.units[np.logical_xor.accumulate(is_boundary)]
    content[bounds[1:][has_next_word] - 1] = SPACE
    offsets = bounds[words.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(
        len(words.counts), pa.py_buffer(offsets), pa.py_buffer(content)
    )


def _document_hashes(found: np.ndarray) -> np.ndarray:
    return splitmix64(
        splitmix64(found["key"].astype(np.uint64)) + found["variant"].astype(np.uint64)
    )


def _deduplicate_occurrences(found: np.ndarray) -> np.ndarray:
    """Drop duplicate occurrences produced by rows with the same id and text, preserving order."""
    order = np.argsort(_document_hashes(found) + found["mark"])
    return found.take(
        np.sort(
            order[
                run_start_mask(*(found[name][order] for name in _VERDICT_DTYPE.names))
            ]
        )
    )


def _split_duplicates(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split occurrences into unique anchors, the earliest per context of each shared anchor, and later duplicates."""
    anchors = found["anchor"].copy()
    anchor_order = np.argsort(anchors)
    is_start = run_start_mask(anchors[anchor_order])
    is_shared = duplicate_run_mask(is_start)
    shared_indices = anchor_order[is_shared]
    anchor_ranks = np.cumsum(is_start[is_shared])
    context_order = np.argsort(found["context"][shared_indices])
    shared_indices = shared_indices[
        context_order[stable_argsort(anchor_ranks[context_order])]
    ]

    shared = found.take(shared_indices)
    is_start = run_start_mask(shared["anchor"], shared["context"])
    is_earliest = run_min_mask(
        is_start, *(shared[name] for name in _VERDICT_DTYPE.names)
    )
    earliest = shared.compress(is_earliest)
    duplicates = _deduplicate_occurrences(
        found.take(np.sort(shared_indices[~is_earliest]))
    )
    duplicates["mark"] += _COPY
    singletons = found.take(np.sort(anchor_order[~is_shared]))
    return (
        singletons,
        earliest.compress(run_start_mask(earliest["anchor"], earliest["context"])),
        duplicates,
    )


def _resolve_windows(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pending occurrences, which are kept for later comparisons, and the resolved ones."""
    singletons, earliest, duplicates = _split_duplicates(found)
    return np.concatenate([singletons, earliest]), duplicates


def _resolve_anchors(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `_resolve_windows`, but keep at most two contexts per anchor, enough to flag later ones for extension."""
    singletons, earliest, duplicates = _split_duplicates(found)
    is_start = run_start_mask(earliest["anchor"])
    diverging = earliest.compress(duplicate_run_mask(is_start))
    diverging["mark"] += _EXTEND
    representatives = earliest.compress(
        np.arange(len(is_start)) - run_start_indices(is_start) < 2
    )
    return np.concatenate([singletons, representatives]), np.concatenate(
        [duplicates, diverging]
    )


def _coalesce_arrays(chunks: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= size:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _pack_by_bucket(records: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one binary payload per target partition."""
    sizes = np.bincount(partition_ids)
    nonempty_ids = np.flatnonzero(sizes)
    offsets = pa.array(
        lengths_to_offsets(sizes[nonempty_ids]) * records.itemsize, pa.int32()
    )
    content = pa.py_buffer(records.take(stable_argsort(partition_ids)).view(np.uint8))
    payloads = pa.Array.from_buffers(
        pa.binary(), len(nonempty_ids), [None, offsets.buffers()[1], content]
    )
    return pa.record_batch({"home": nonempty_ids.astype("i4"), "content": payloads})


def _map_buckets(
    parcels: DataFrame,
    dtype: np.dtype,
    n_partitions: int,
    process_fn: Callable,
    schema: str,
) -> DataFrame:
    """Repartition payloads by `home` and call `process_fn` once per partition with chunks of deserialized records."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        contents = (
            batch["content"].to_numpy(zero_copy_only=False) for batch in batches
        )
        return process_fn(
            np.frombuffer(b"".join(content), dtype) for content in contents
        )

    # Data is already balanced across `home` values, so each gets its own partition. Hash partitioning would add skew.
    return map_in_arrow_buffered(
        parcels.repartitionById(n_partitions, "home"), process_partition, schema
    )


def _shuffle_by_anchor(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    resolve_fn: _ResolveFn,
    n_partitions: int,
) -> DataFrame:
    """Shuffle occurrences by anchor and resolve them. Return result payloads, with one target partition per document."""
    chunk_size = OCCURRENCES_AT_ONCE
    n_buckets = BUCKETS_PER_TASK

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in _coalesce_arrays(
            map(extract_fn, split_batches(batches)), chunk_size
        ):
            pending, resolved = resolve_fn(occurrences)
            # Resolved occurrences need no more comparisons, so clear their hashes and partition them by document.
            resolved["anchor"] = resolved["context"] = 0
            partition_ids = (
                np.concatenate([pending["anchor"] >> 32, _document_hashes(resolved)])
                % n_partitions
            )
            yield _pack_by_bucket(
                np.concatenate([pending, resolved]).astype(_SHUFFLE_DTYPE),
                partition_ids.astype(np.int64),
            )

    def reduce_partition(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        pending = [np.empty(0, _OCCURRENCE_DTYPE)] * n_buckets
        for occurrences in _coalesce_arrays(
            (chunk.astype(_OCCURRENCE_DTYPE) for chunk in chunks),
            n_buckets * chunk_size,
        ):
            is_pending = occurrences["mark"] & 3 == _OPEN
            result_chunks = [occurrences.compress(~is_pending)]
            for bucket in range(n_buckets):
                incoming = occurrences.compress(
                    is_pending & (occurrences["anchor"] % n_buckets == bucket)
                )
                pending[bucket], resolved = resolve_fn(
                    np.concatenate([pending[bucket], incoming])
                )
                result_chunks.append(resolved)
            results = np.concatenate(result_chunks)
            yield _pack_by_bucket(
                results[[*_VERDICT_DTYPE.names]].astype(_VERDICT_DTYPE),
                (_document_hashes(results) % n_partitions).astype(np.int64),
            )

    return _map_buckets(
        map_in_arrow_buffered(docs, map_partition, _PAYLOAD_SCHEMA),
        _SHUFFLE_DTYPE,
        n_partitions,
        reduce_partition,
        _PAYLOAD_SCHEMA,
    )


def _group_by_document(
    payloads: DataFrame, period: int, n_partitions: int
) -> DataFrame:
    """Aggregate results into one row per matched document, with spans of its `copied` and `diverging` positions.

    Positions at most `period` apart are merged into one span, since the windows around them leave no gap.
    """

    def merge_spans(chunks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        results = np.concatenate([np.empty(0, _VERDICT_DTYPE), *chunks])
        keys, key_ranks = np.unique(results["key"], return_inverse=True)
        documents, row_indices = np.unique(
            key_ranks << 32 | results["variant"].astype(np.uint32), return_inverse=True
        )
        marks = np.sort(row_indices << 32 | results["mark"])
        columns = {"key": keys[documents >> 32], "variant": documents.astype(np.int32)}
        for name, status in (("copied", _COPY), ("diverging", _EXTEND)):
            status_marks = marks[marks & 3 == status]
            columns[name] = _positions_to_spans(
                status_marks >> 32,
                (status_marks & 0xFFFFFFFF) >> 2,
                len(documents),
                period,
            )
        yield pa.record_batch(columns)

    schema = f"key long, variant int, copied {_SPANS_TYPE}, diverging {_SPANS_TYPE}"
    return _map_buckets(payloads, _VERDICT_DTYPE, n_partitions, merge_spans, schema)
