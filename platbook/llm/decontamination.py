"""Benchmark decontamination: find and drop documents with exact or fuzzy matches to an evaluation benchmark.

The benchmark is indexed and sent to the executors, so documents are scanned without a shuffle. A benchmark that is
too large for one index is split into parts, with one scan per part.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from platbook.llm.batches import split_batches, with_computed_columns
from platbook.llm.columns import integer_divide, row_key, sanitize_utf8
from platbook.llm.offsets import with_offset
from platbook.llm.qgram_index import QGramIndex, ShortItemIndex, MatchTolerance
from platbook.operators.skew import skew_join
from platbook.sources.frames import union_all
from platbook.sources.scratch import materialize

# An index holds at most this many characters plus one item, and uses about 100 MB when full.
MAX_INDEX_CHARS = 2_000_000


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Match each row against `benchmark` (item_id, text), returning `doc_id`, `contaminated`, `leaks`, `short_matches`.

    A leak matches a passage from anywhere in an item (see `MatchTolerance`) and has `start` and `end` offsets in code
    points, `item_id` and `edits`. Case, punctuation and whitespace are ignored. The best-matching passage is reported
    per item, or per overlapping section of a long item. Ties go to the first occurrence.

    Items shorter than `tolerance.min_chars` are matched exactly, as whole words. They may match by chance, so their
    first occurrences are reported separately in `short_matches` and don't mark a document as `contaminated`.

    Null and empty texts on either side never match, and long texts are not truncated. Rows are processed
    independently, so null and duplicate ids pass through. Duplicate items count once. Other columns are ignored.
    """
    match = F.struct("start", "end", "item_id", "edits")
    filters = {"leaks": ~F.col("short"), "short_matches": F.col("short")}
    parts = _split_benchmark(benchmark, tolerance, index_chars)
    matches = union_all(
        _occurrences(docs, part, tolerance, with_short=True) for part in parts
    )
    aggs = (
        F.array_sort(F.collect_set(F.when(condition, match))).alias(name)
        for name, condition in filters.items()
    )
    doc_matches = skew_join(
        docs.select(row_key("text").alias("key")),
        matches.groupBy("key").agg(*aggs),
        ["key"],
    )
    doc_matches = doc_matches.withColumns(
        {name: F.coalesce(name, F.array()) for name in filters}
    )
    return doc_matches.select(
        "key.doc_id", (F.size("leaks") > 0).alias("contaminated"), *filters
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    index_chars: int = MAX_INDEX_CHARS,
    drop_short_matches: bool = False,
) -> DataFrame:
    """Drop rows with leaks (see `find_leaks`), and also rows with short matches if `drop_short_matches` is set.

    Other rows are returned unchanged. If the benchmark fits in one index, this is a filter with no shuffle.
    Matches for any remaining parts are materialized first and then removed with an anti join.
    """
    parts = _split_benchmark(benchmark, tolerance, index_chars)
    indexes = _build_indexes(next(parts), tolerance, drop_short_matches)

    def flag_leaks(texts: pa.Array) -> dict[str, np.ndarray]:
        matched_rows = np.concatenate(
            [index.search(texts)["text"] for index in indexes]
        )
        return {"leaks": np.isin(np.arange(len(texts)), matched_rows)}

    keyed_docs = docs.select(
        F.struct("*").alias("row"), row_key("text").alias("key"), "text"
    )
    clean_docs = with_computed_columns(
        keyed_docs, "text", "leaks boolean", flag_leaks
    ).where(~F.col("leaks"))
    if remaining_matches := [
        _occurrences(docs, part, tolerance, drop_short_matches) for part in parts
    ]:
        clean_docs = clean_docs.join(union_all(remaining_matches), "key", "left_anti")
    return clean_docs.select("row.*")


def _build_indexes(
    part: pa.Table, tolerance: MatchTolerance, with_short: bool
) -> list[QGramIndex | ShortItemIndex]:
    index_classes = (QGramIndex, ShortItemIndex) if with_short else (QGramIndex,)
    return [
        index_class(part["text"].combine_chunks(), tolerance)
        for index_class in index_classes
    ]


def _occurrences(
    docs: DataFrame, part: pa.Table, tolerance: MatchTolerance, with_short: bool
) -> DataFrame:
    indexes = _build_indexes(part, tolerance, with_short)
    item_ids = part["item_id"].combine_chunks()

    def search_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            for index in indexes:
                matches = index.search(chunk["text"])
                matches["short"] = np.full(
                    len(matches["text"]), isinstance(index, ShortItemIndex)
                )
                id_cols = {
                    "key": chunk["key"].take(matches.pop("text")),
                    "item_id": item_ids.take(matches.pop("item")),
                }
                yield pa.record_batch(id_cols | matches)

    keyed_docs = docs.select(
        row_key("text").alias("key"), sanitize_utf8("text").alias("text")
    )
    key_type = keyed_docs.schema["key"].dataType.simpleString()
    id_type = from_arrow_type(item_ids.type).simpleString()
    schema = f"key {key_type}, item_id {id_type}, edits long, start long, end long, short boolean"
    return materialize(keyed_docs.mapInArrow(search_batches, schema))


def _split_benchmark(
    benchmark: DataFrame, tolerance: MatchTolerance, index_chars: int
) -> Iterator[pa.Table]:
    """Yield one table of benchmark items per index. Always yields at least one table, which may be empty."""
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text"))
    items = items.where(F.length("text") > 0)
    # Count each item as at least `min_chars` long, so that an index's character limit also bounds its row count.
    item_chars = F.greatest(F.length("text"), F.lit(tolerance.min_chars))
    total_chars = items.agg(F.sum(item_chars)).first()[0] or 0
    if total_chars <= index_chars:
        yield items.toArrow()
        return
    n_parts = total_chars // index_chars + 1
    bucket = F.pmod(F.xxhash64("item_id", "text"), n_parts)
    items_with_offsets = materialize(
        with_offset(items, item_chars, [], bucket, ["item_id", "text"])
    )
    for part_id in range(n_parts):
        yield items_with_offsets.where(
            integer_divide(F.col("offset"), index_chars) == part_id
        ).toArrow()
