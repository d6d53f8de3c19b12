import random
import re

import duckdb
import pytest

from platbook.llm import substrings
from platbook.llm.queries import DEDUPLICATED_PASSAGES_SQL, deduplicated_passages
from platbook.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results[doc_id] = len(words), len(removed), sorted(removed), deduplicated_text
    return results


def collect_results(df):
    return {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            [pos for span in row.removed for pos in range(*span)],
            row.text,
        )
        for row in df.collect()
    }


def generate_overlapping_texts(rng, window):
    """Generate texts that share excerpts both shorter and longer than the window, at varying offsets."""
    passages = [generate_text(rng, 3 * window).split() for _ in range(3)] + [
        ["ha"] * 3 * window,
        ["to", "fro"] * window,
    ]

    def generate_segment():
        start = rng.randrange(window)
        excerpt = rng.choice(passages)[
            start : start + rng.choice([window - 1, window, window + 1, 2 * window])
        ]
        return excerpt + generate_text(rng, rng.randrange(15)).split()

    return [
        rng.choice([" ", "\n", " \t"]).join(
            sum((generate_segment() for _ in range(n % 4)), [])
        )
        for n in range(240)
    ]


@pytest.mark.parametrize(
    "window, cover", [(20, DifferenceCover()), (8, DifferenceCover(7, (0, 1, 3)))]
)
def test_result_matches_brute_force(any_spark, monkeypatch, window, cover):
    monkeypatch.setattr(substrings, "OCCURRENCES_AT_ONCE", 50)
    rng = random.Random(window)
    texts = (
        generate_overlapping_texts(rng, window)
        + EDGE_CASE_TEXTS
        + [f"again {EDGE_CASE_TEXTS[-1]}"]
    )
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    assert collect_results(
        remove_repeated_passages(documents(any_spark, rows), window, cover)
    ) == brute_force(rows, window)


def test_finds_minimum_length_match_at_every_offset_pair(spark):
    rng, rows = random.Random(5), []
    for first in range(13):
        for second in range(13):
            passage = generate_text(rng, 20)
            rows += [
                (len(rows) + k, f"{generate_text(rng, offset)} {passage}")
                for k, offset in enumerate((first, second))
            ]
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "n_removed") == [
        (doc_id, doc_id % 2 * 20) for doc_id, _ in rows
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    short_text = generate_text(random.Random(6), 30)
    long_text = generate_text(random.Random(7), 50)
    docs = documents(
        spark,
        [
            (1, short_text),
            (1, short_text),
            (2, short_text),
            (2, long_text),
            (None, long_text),
        ],
    )
    assert collect_sorted_rows(
        remove_repeated_passages(docs), "doc_id", "n_words", "n_removed"
    ) == [
        (None, 50, 50),
        (1, 30, 0),
        (1, 30, 0),
        (2, 30, 30),
        (2, 50, 0),
    ]
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_duplicate_words_are_not_shuffled_as_individual_rows(cramped_spark):
    text = generate_text(random.Random(8), 20_000)
    result = remove_repeated_passages(
        documents(cramped_spark, [(doc_id, text) for doc_id in range(6)])
    )
    assert sorted(row.n_removed for row in result.collect()) == [0] + [20_000] * 5
    assert (
        max(
            map(
                float,
                re.findall(
                    r"rowCount=([\d.E+]+)", get_physical_plan(result, "formatted")
                ),
            )
        )
        < 500
    )


def test_shuffles_at_most_one_row_per_partition_pair(spark):
    session, num_partitions = spark.newSession(), 8
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    rng = random.Random(9)
    passages = [generate_text(rng, 30) for _ in range(200)]
    rows = list(
        enumerate(
            [" ".join(rng.sample(passages, 50)) for _ in range(24)]
            + [" ".join(passages)] * 24
        )
    )
    result = remove_repeated_passages(
        documents(session, rows).repartition(num_partitions)
    )
    assert collect_results(result) == brute_force(rows, 20)
    assert (
        max(
            map(
                float,
                re.findall(
                    r"rowCount=([\d.E+]+)", get_physical_plan(result, "formatted")
                ),
            )
        )
        <= num_partitions * num_partitions
    )


def test_residues_must_cover_all_differences():
    with pytest.raises(ValueError):
        DifferenceCover(13, (0, 1, 2, 3))


def test_sample_corpus_matches_sql_and_is_shuffled_once(cramped_spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(DEDUPLICATED_PASSAGES_SQL).fetchall()
    result = deduplicated_passages(cramped_spark, small_data)
    assert_rows_equal(result, expected)
    assert get_physical_plan(result).count("ReusedExchange") >= 2
