import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platbook.llm import qgram_index
from platbook.llm.decontamination import drop_contaminated, find_leaks
from platbook.llm.qgram_index import QGramIndex, MatchTolerance
from platbook.llm.queries import benchmark_leaks
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

# A synthetic benchmark question.
QUESTION = (
    "Which river flows through Zürich, and into which larger river does it empty?"
)


def normalize_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text, using unbanded DP."""
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.minimum(
            row + 1, np.append(len(passage), row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def best_passage_edit_distance(item, text):
    """Return the edit distance of the item's passage that is furthest under its edit budget.

    Runs unbanded DP from every start offset. Returns None if every passage exceeds its budget.
    """
    min_length = min(len(item), MatchTolerance().passage_chars)
    code_points = np.array([*map(ord, text)])
    positions = np.arange(len(text) + 1)
    rows = np.zeros((0, len(text) + 1), int)
    passages = []
    for end, char in enumerate(item, 1):
        rows = np.vstack([rows, np.zeros_like(positions)])
        next_rows = rows + 1
        next_rows[:, 1:] = np.minimum(
            next_rows[:, 1:], rows[:, :-1] + (code_points != ord(char))
        )
        rows = np.minimum.accumulate(next_rows - positions, axis=1) + positions
        candidates = enumerate(
            rows.min(axis=1)[: max(end - min_length + 1, 0)].tolist()
        )
        passages += [
            (10 * edits - (end - start), start, -end, edits)
            for start, edits in candidates
        ]
    excess, _, _, edits = min(passages)
    return edits if excess <= 0 else None


def corrupt_text(rng, text, num_edits):
    """Apply insertions, deletions or substitutions at random or evenly spaced positions in the text."""
    chars = list(text)
    edit_types = rng.choice(["ids", "i", "d", "s"])
    gram_size = MatchTolerance().gram
    positions = rng.choice(
        [
            rng.sample(range(len(text)), num_edits),
            range(gram_size - 1, len(text), gram_size)[:num_edits],
        ]
    )
    for pos in sorted(positions, reverse=True):
        chars[pos : pos + 1] = {"i": [chars[pos], "z"], "d": [], "s": ["z"]}[
            rng.choice(edit_types)
        ]
    return "".join(chars)


@pytest.mark.parametrize(
    "letters, hits_at_once", [("abcdefghijklmnop", 10**6), ("ab", 3_000)]
)
def test_qgram_filter_and_banded_alignment_match_full_alignment(
    monkeypatch, letters, hits_at_once
):
    monkeypatch.setattr(qgram_index, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(9)
    items = [
        generate_text(rng, 60, letters)[:length].strip()
        for length in (34, 60, 81, 120, 159)
    ]
    texts = []
    for _ in range(150):
        item = rng.choice(items)
        quote = corrupt_text(rng, item, max(0, len(item) // 10 + rng.randint(-3, 2)))
        prefix, suffix = (
            generate_text(rng, rng.randrange(9), letters) for _ in range(2)
        )
        texts.append(f"{prefix} {quote} {suffix}")
    pairs = {
        (t, i): (item, normalize_text(text) + " ")
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    full_matches = {
        pair
        for pair, (item, text) in pairs.items()
        if min_substring_edit_distance(item, text) <= len(item) // 10
    }
    expected = {
        pair: edits
        for pair in pairs
        if (edits := best_passage_edit_distance(*pairs[pair])) is not None
    }
    matches = QGramIndex(pa.array(items), MatchTolerance()).search(pa.array(texts))
    assert 50 < len(expected) < 150
    assert (
        dict(zip(zip(matches["text"], matches["item"]), matches["edits"])) == expected
    )
    assert 50 < len(full_matches) and full_matches < expected.keys()


@pytest.mark.parametrize(
    "length, edits", [(50, 0), (50, 5), (80, 0), (80, 8), (130, 13)]
)
def test_finds_excerpts_at_every_offset(length, edits):
    rng = random.Random(length + edits)
    items = [
        "".join(rng.choices("abcdefghijklmnop", k=size))
        for size in (81, 150, 218, 257, 700)
    ]
    excerpts = [
        (i, item[start : start + length])
        for i, item in enumerate(items)
        for start in range(len(item) - length + 1)
    ]
    texts = [
        f"{generate_text(rng, 9)} {corrupt_text(rng, excerpt, edits)} {generate_text(rng, 9)}"
        for _, excerpt in excerpts
    ]
    matches = QGramIndex(pa.array(items), MatchTolerance()).search(pa.array(texts))
    assert set(zip(matches["text"], matches["item"])) == {
        (t, i) for t, (i, _) in enumerate(excerpts)
    }


def test_finds_and_drops_document_quoting_middle_of_item(spark):
    words = generate_text(random.Random(16), 40).split()
    quote = " ".join(words[8:32])
    docs = documents(spark, [(1, f"12345 {quote} 67890"), (2, " ".join(words[18:23]))])
    benchmark = create_dataframe(
        spark, "item_id long, text string", [(7, " ".join(words))]
    )
    leaks = {
        row.doc_id: [tuple(leak) for leak in row.leaks]
        for row in find_leaks(docs, benchmark).collect()
    }
    assert leaks == {1: [(6, 6 + len(quote), 7, 0)], 2: []}
    assert collect_sorted_rows(drop_contaminated(docs, benchmark), "doc_id") == [(2,)]


def test_leak_offsets_span_quote_regardless_of_case_and_punctuation(spark):
    quote = (
        "WHICH river flows\nthrough ZÜRICH -- and into which lager river does it empty"
    )
    text = f"🙂 Quiz:  {quote}? The Limmat."
    partial_quotes = [(20, QUESTION[:40]), (21, QUESTION[40:])]
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (10, text),
            (11, f"{EDGE_CASE_TEXTS[-1]} {QUESTION}"),
            *partial_quotes,
        ],
    )
    items = [
        ("q1", QUESTION),
        ("q1", QUESTION),
        ("short", "word"),
        ("empty", ""),
        ("null", None),
    ]
    result = {
        row.doc_id: row
        for row in find_leaks(
            docs, create_dataframe(spark, "item_id string, text string", items)
        ).collect()
    }
    assert len(result) == 11 and {
        doc_id for doc_id, row in result.items() if row.contaminated
    } == {10, 11}
    assert [
        (text[leak.start : leak.end], leak.item_id, leak.edits)
        for leak in result[10].leaks
    ] == [(quote, "q1", 1)]
    assert result[0].leaks == []


@pytest.mark.parametrize("index_chars", [10**6, 1_500])
def test_finds_excerpts_of_long_items_regardless_of_index_size(spark, index_chars):
    rng = random.Random(10)
    items = [(item_id, generate_text(rng, 100)) for item_id in range(8)]
    rows = [
        (item_id, f"{generate_text(rng, 30)} {text[150:350]}")
        for item_id, text in items
    ] + [(99, generate_text(rng, 500))]
    benchmark = create_dataframe(spark, "item_id long, text string", items)
    clean_df = drop_contaminated(
        documents(spark, rows), benchmark, index_chars=index_chars
    )
    assert collect_sorted_rows(clean_df, "doc_id") == [(99,)]


@pytest.mark.parametrize("index_chars", [10**6, 100])
def test_short_items_match_exact_whole_words_and_are_reported_separately(
    spark, index_chars
):
    # Synthetic questions. The third is short only after its punctuation is stripped.
    items = [
        (1, "Who wrote Émile?"),
        (2, "who wrote émile"),
        (3, "Two plus two is " + "_" * 30),
        (4, "?!"),
    ]
    texts = [
        "Who wrote Émile?",
        "🙂 Two, plus TWO is 4; two plus two is 4",
        "who wrote Émiles",
        "Ywho wrote Émile",
    ]
    docs = documents(
        spark,
        enumerate(
            [*texts, "who wrote", "Émile", "who wrate Émile", "?!", None, QUESTION]
        ),
    )
    benchmark = create_dataframe(
        spark, "item_id long, text string", [*items, (5, QUESTION)]
    )
    rows = find_leaks(docs, benchmark, index_chars=index_chars).collect()
    matches = {
        row.doc_id: [*map(tuple, row.short_matches)]
        for row in rows
        if row.short_matches
    }
    assert matches == {0: [(0, 15, 1, 0), (0, 15, 2, 0)], 1: [(2, 18, 3, 0)]}
    assert [row.doc_id for row in rows if row.contaminated or row.leaks] == [9]
    for drop_short_matches, first_clean_id in ((False, 0), (True, 2)):
        clean_df = drop_contaminated(
            docs,
            benchmark,
            index_chars=index_chars,
            drop_short_matches=drop_short_matches,
        )
        assert collect_sorted_rows(clean_df, "doc_id") == [
            (doc_id,) for doc_id in range(first_clean_id, 9)
        ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    benchmark = create_dataframe(spark, "item_id long, text string", [(None, QUESTION)])
    docs = documents(
        spark,
        [(1, QUESTION), (1, "clean"), (1, "clean"), (None, QUESTION), (None, None)],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert find_leaks(documents(spark, []), benchmark).count() == 0


def test_drop_contaminated_with_single_index_avoids_shuffle(cramped_spark):
    docs = create_dataframe(
        cramped_spark,
        "doc_id long, text string, leaks int",
        [(1, QUESTION, 7), (2, "clean", 8)],
    )
    clean_df = drop_contaminated(
        docs,
        create_dataframe(cramped_spark, "item_id long, text string", [(1, QUESTION)]),
    )
    assert collect_sorted_rows(clean_df) == [(2, "clean", 8)]
    assert not any(node in get_physical_plan(clean_df) for node in ("Exchange", "Join"))


def test_rejects_tolerance_too_loose_for_qgram_filter():
    with pytest.raises(ValueError):
        MatchTolerance(error_rate=0.2, gram=8)


def test_flags_sample_documents_that_quote_benchmark_items(spark, small_data):
    items = [
        normalize_text(text)
        for text in pq.read_table(f"{small_data}/benchmark.parquet")["text"].to_pylist()
    ]
    texts = {
        row["doc_id"]: normalize_text(row["text"])
        for row in pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, small_data).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids
