import random
from collections import Counter
from dataclasses import replace

import pytest

from platbook.llm.copies import COPIES_AT_ONCE
from platbook.llm.mixing import (
    MixConfig,
    named_weights,
    plan_mix,
    round_robin_weights,
    schedule_blocks,
)
from platbook.llm.queries import source_mix
from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

RECIPE = MixConfig(budget=1.5, max_epochs=2, block_words=50)


def reference_targets(sizes):
    """Allocate the word budget by weight, repeatedly capping sources at the epoch limit and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and words_per_weight * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {
                source: words_per_weight * weights[source] for source in sizes
            } | capped
        capped |= newly_capped


def assert_on_target(usage):
    sizes, sampled_words = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_words[row.source] - row.target) <= 0.5
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    sources = ["hot", "hot", "hot", "B", "a", "é", "🙂", "", None]
    base_rows = [
        (doc_id, "w " * rng.randrange(90), rng.choice(sources)) for doc_id in range(600)
    ]
    return (
        base_rows
        + base_rows[:3]
        + [
            (None, "no id", "a"),
            (700, None, "void"),
            (701, EDGE_CASE_TEXTS[-1][:200_000], "long"),
        ]
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        documents(spark, rows, "source string"), round_robin_weights(5, 2, 1), RECIPE
    )


def test_every_source_meets_its_redistributed_target(mix, rows):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert_on_target(usage)


def test_pieces_fill_contiguous_slots_with_fixed_size_blocks(mix):
    words_by_slot, stream_by_slot = Counter(), {}
    for piece in sorted(
        mix.pieces.collect(), key=lambda piece: (piece.slot, piece.position)
    ):
        assert (
            piece.position == words_by_slot[piece.slot]
            and 0 <= piece.first_word <= piece.size - piece.n_words
        )
        assert stream_by_slot.setdefault(piece.slot, piece.stream) == piece.stream
        words_by_slot[piece.slot] += piece.n_words
    assert (
        sorted(words_by_slot) == list(range(len(words_by_slot)))
        and max(words_by_slot.values()) == RECIPE.block_words
    )
    assert (
        max(
            Counter(
                stream_by_slot[slot]
                for slot in words_by_slot
                if words_by_slot[slot] < RECIPE.block_words
            ).values()
        )
        == 1
    )


def test_plan_depends_on_seed_but_not_partitioning(cramped_spark, mix, rows):
    docs = documents(cramped_spark, rows[::-1], "source string")
    same_seed_mix, reseeded_mix = (
        plan_mix(docs, round_robin_weights(5, 2, 1), replace(RECIPE, seed=seed))
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(same_seed_mix.usage())
        == collect_sorted_rows(mix.usage())
        != collect_sorted_rows(reseeded_mix.usage())
    )


def test_every_schedule_prefix_approximates_target_proportions(spark):
    quotas = {"a": 6_000, "b": 2_999, "c": 1_000, "d": 1, "e": 0}
    schedule_df = schedule_blocks(
        create_dataframe(spark, "stream string, blocks long", quotas.items())
    )
    block_counts = Counter()
    for slot, row in enumerate(schedule_df.sort("slot").collect()):
        assert (row.slot, row.block) == (slot, block_counts[row.stream])
        block_counts[row.stream] += 1
        assert all(
            abs(block_counts[stream] - (slot + 1) * quota / 10_000) < 5
            for stream, quota in quotas.items()
        )
    assert block_counts == +Counter(quotas)


def test_sampled_documents_are_intact_and_repeated_per_epoch(spark):
    rows = [(1, "a b", "up"), (2, "a b c d", "even"), (3, "a b", "out"), (4, "", "up")]
    docs = documents(spark, rows, "source string")
    sampled_df = plan_mix(
        docs, named_weights({"up": 1, "even": 1}), MixConfig(max_epochs=3)
    ).draw(docs)
    assert sampled_df.dtypes == docs.dtypes
    assert collect_sorted_rows(sampled_df, "doc_id", "text") == [
        (1, "a b"),
        (1, "a b"),
        (2, "a b c d"),
    ]


def test_heavily_duplicated_rows_get_distinct_offsets(cramped_spark):
    num_copies = 2 * COPIES_AT_ONCE + 5
    rows = [(None, "a b", "hot")] * num_copies + [
        (1, "c d", "hot"),
        (2, "e " * 9_000, "cold"),
    ]
    mix = plan_mix(
        documents(cramped_spark, rows, "source string"),
        round_robin_weights(5, 2, 1),
        RECIPE,
    )
    offsets = sorted(
        row.offset for row in mix.documents.where("stream.source = 'hot'").collect()
    )
    assert offsets == list(range(0, 2 * num_copies + 2, 2))
    assert_on_target(mix.usage().collect())


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(spark, rows):
    usage_df = plan_mix(
        documents(spark, rows, "source string"), round_robin_weights(1)
    ).usage()
    assert collect_sorted_rows(usage_df, "size", "target", "taken") == [
        (0, 0.0, 0)
    ] * len(rows)


def test_mixes_sample_corpus_without_python_udfs(spark, small_data):
    usage_df = source_mix(spark, small_data)
    assert_on_target(usage_df.collect())
    assert not any(
        node in get_physical_plan(usage_df)
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )
