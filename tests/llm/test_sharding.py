import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from platbook.llm import sharding
from platbook.llm.queries import shuffled_shards
from platbook.llm.sharding import (
    BucketSize,
    assign_shards,
    fisher_yates_position,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import get_physical_plan, collect_sorted_rows


def assert_balanced_and_contiguous(rows, num_shards):
    base_size, remainder = divmod(len(rows), num_shards)
    expected = [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_position_matches_in_memory_shuffle(spark):
    swap_index = F.pmod(F.xxhash64(F.lit(7), "id"), F.col("id") + 1).alias("draw")
    steps_df = spark.range(200).select(
        "id",
        swap_index,
        fisher_yates_position(F.col("id"), F.lit(200), F.lit(7)).alias("place"),
    )
    items = list(range(200))
    rows = sorted(steps_df.collect())
    for step in rows:
        items[step.id], items[step.draw] = items[step.draw], items[step.id]
    assert [items[row.place] for row in rows] == list(range(200))


def test_bucket_permutations_are_uniformly_distributed(spark):
    permutation = F.array(
        *(
            fisher_yates_position(F.lit(index), F.lit(4), F.col("id"))
            for index in range(4)
        )
    )
    counts = [
        row["count"]
        for row in spark.range(24_000).groupBy(permutation).count().collect()
    ]
    assert len(counts) == 24 and 880 < min(counts) and max(counts) < 1_120


def test_order_is_random_and_depends_only_on_seed_and_content(spark, cramped_spark):
    rows = [(doc_id, "the same text") for doc_id in range(2_003)]

    def collect_assignments(session, input_rows, seed):
        sharded_df = assign_shards(
            documents(session, input_rows), 7, seed, BucketSize(rows=20)
        )
        return collect_sorted_rows(sharded_df, "doc_id", "shard", "slot")

    baseline = collect_assignments(spark, rows, 0)
    assert (
        baseline
        == collect_assignments(cramped_spark, rows[::-1], 0)
        != collect_assignments(spark, rows, 1)
    )
    assert np.abs(np.corrcoef(np.array(baseline).T)[0, 1:]).max() < 0.08


@pytest.mark.parametrize(
    "rows",
    [[], [(None, None)], [*enumerate(EDGE_CASE_TEXTS), (1, ""), (1, ""), (None, "a")]],
)
def test_preserves_all_edge_case_rows(spark, rows):
    docs = documents(spark, rows).withColumn("SLOT", F.lit("stale"))
    sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == [*docs.columns[:-1], "shard", "slot"]
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert_balanced_and_contiguous(sharded_rows, 4)


def test_distributes_duplicate_rows_across_all_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN_LENGTH", 16)
    monkeypatch.setattr("platbook.llm.copies.COPIES_AT_ONCE", 16)
    rows = [(0, "copy")] * 1_000 + [(doc_id, "other") for doc_id in range(1, 2_001)]
    sharded_df = assign_shards(
        documents(spark, rows), 10, bucket_size=BucketSize(rows=50)
    )
    sharded_rows = sharded_df.collect()
    assert_balanced_and_contiguous(sharded_rows, 10)
    duplicates_by_shard = Counter(row.shard for row in sharded_rows if row.doc_id == 0)
    assert duplicates_by_shard.total() == 1_000 and all(
        65 < duplicates_by_shard[shard] < 135 for shard in range(10)
    )
    assert not any(
        node in get_physical_plan(sharded_df) for node in ("Python", "Arrow")
    )


def test_files_sorted_by_name_preserve_slot_order(cramped_spark, tmp_path):
    docs = documents(
        cramped_spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    )
    written_df = write_shards(
        assign_shards(docs, 2, bucket_size=BucketSize(rows=10)),
        str(tmp_path / "shards"),
    )
    assert_balanced_and_contiguous(written_df.collect(), 2)
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(250))


def test_round_trip_preserves_sample_corpus(spark, small_data):
    sharded_rows = shuffled_shards(spark, small_data).collect()
    assert_balanced_and_contiguous(sharded_rows, 24)
    source_rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in source_rows}
    assert {row.doc_id: (row.size, row.text_crc32) for row in sharded_rows} == {
        doc_id: (len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    }
