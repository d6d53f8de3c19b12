import random
from collections import Counter

import pytest

import corpus_pipeline
from platbook.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_dataframe, collect_sorted_rows
from tests.test_lost_executors import losing_everything

EXTRA_COLUMNS_DDL = "lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and benchmark, and return their directory.

    Documents 0-59 are clean, 60 is an exact duplicate, 61 is a near-duplicate,
    62 quotes the benchmark, and 63 onward contain no letters.
    """
    rng = random.Random(14)
    root = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(rng, 200, "abcdefgh") for _ in range(60)]
    benchmark_text = generate_text(rng, 30, "abcdefgh")
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} bad",
        f"{generate_text(rng, 99, 'abcdefgh')} {benchmark_text}",
        "1 2 3",
        *EDGE_CASE_TEXTS[:3],
    ]
    rows = [
        (n, text, "aa" if n % 7 else None, ["web", "wiki", None][n % 3])
        for n, text in enumerate(texts)
    ]
    documents(spark, rows, EXTRA_COLUMNS_DDL).write.parquet(
        str(root / "documents.parquet")
    )
    create_dataframe(
        spark, "item_id long, text string", [(1, benchmark_text)]
    ).write.parquet(str(root / "benchmark.parquet"))
    return str(root)


@pytest.fixture(scope="module")
def stages(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    return results


def test_each_stage_processes_previous_stage_output(stages):
    assert all(result.dtypes == stages[0].dtypes for result in stages[:-1])
    _, identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(doc_id for doc_id, in collect_sorted_rows(result, "doc_id"))
        for result in stages
    )
    assert identified == Counter(range(63))
    assert deduplicated == Counter([*range(60), 62])
    assert decontaminated == Counter(range(60))
    # The budget equals 90 documents: 'web' is capped at two epochs of its 20, and the others split the remaining 50 at 2:1.
    assert [sum(mixed[n] for n in range(source, 60, 3)) for source in range(3)] == [
        40,
        34,
        17,
    ]
    assert sharded == mixed


def test_run_produces_same_shards_under_repeated_executor_failures(
    cramped_spark, folder, stages
):
    with losing_everything(cramped_spark, times=8, seconds_apart=2):
        result = collect_sorted_rows(
            corpus_pipeline.run(cramped_spark, folder), "doc_id", "shard", "slot"
        )
    assert result == collect_sorted_rows(stages[-1], "doc_id", "shard", "slot")


@pytest.mark.parametrize(
    "rows, counts", [([], [0] * 5), ([(None, None, None, None)] * 2, [0, 2, 2, 0, 2])]
)
def test_every_stage_handles_empty_and_null_input(spark, folder, rows, counts):
    docs = documents(spark, rows, EXTRA_COLUMNS_DDL)
    assert [
        len(stage(spark, docs, folder).collect()) for _, stage in corpus_pipeline.STAGES
    ] == counts
