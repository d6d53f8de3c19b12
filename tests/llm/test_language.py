import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from platbook.llm.context_tree import ContextTree
from platbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_identified_languages,
)
from platbook.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcdeé", "bb": "defghi"}


def count_ngrams(texts, order):
    padded = [b" " * order + text for text in texts]
    ngrams = (
        text[end - order : end + 1]
        for text in padded
        for end in range(order, len(text))
    )
    return Counter(ngram[start:] for ngram in ngrams for start in range(order + 1))


def reference_ppm_bits(counts, context, byte):
    """Return the code length in bits of one byte under PPM, using escape method C with exclusions."""
    probability, excluded = 1.0, set()
    for start in range(len(context) + 1):
        byte_counts = {
            b: n
            for b in set(range(256)) - excluded
            if (n := counts[context[start:] + bytes([b])])
        }
        total = sum(byte_counts.values()) + len(byte_counts)
        if byte in byte_counts:
            return -math.log2(probability * byte_counts[byte] / total)
        probability *= len(byte_counts) / total if byte_counts else 1
        excluded |= byte_counts.keys()
    return -math.log2(probability / (256 - len(excluded)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [
        (None, generate_text(rng, 200, letters), lang)
        for lang, letters in ALPHABETS.items()
        for _ in range(10)
    ]
    rows += [(1, None, "cc"), (2, "xyz", None), (3, "", "aa")]
    return fit_language_model(documents(spark, rows, "lang string"))


@pytest.mark.parametrize("order", [0, 2, 3, 6])
def test_code_lengths_match_reference_ppm(order):
    counts = count_ngrams([b"abracadabra alakazam abba"], order)
    nodes = np.array([int.from_bytes(b"\x01" + ngram) for ngram in counts])
    tree = ContextTree(nodes, np.array(list(counts.values())), order)
    for history in (b"cadabr", b"zzzzab", b"zzzzzq", b"      "):
        context = history[len(history) - order :]
        bits = tree.code_lengths((int.from_bytes(context) << 8) + np.arange(256))
        assert bits == pytest.approx(
            [reference_ppm_bits(counts, context, byte) for byte in range(256)]
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_scores_full_text_independently_of_adjacent_rows(spark):
    fitted_model = fit_language_model(
        documents(
            spark, [(1, "Abra, cadabra!", "aa"), (2, "bar 42 cab", "aa")], "lang string"
        )
    )
    counts = count_ngrams([b"abra cadabra ", b"bar cab "], 3)
    padded = b"   a crab "
    expected = np.mean(
        [
            reference_ppm_bits(counts, padded[i - 3 : i], padded[i])
            for i in range(3, len(padded))
        ]
    )
    docs = documents(spark, [(1, "bar"), (2, "... A  CRAB"), (3, "cab")]).coalesce(1)
    assert identify_languages(docs, fitted_model).where(
        "doc_id = 2"
    ).first().bits_per_byte == pytest.approx(expected)


def test_edge_case_texts_get_valid_predictions(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 🙂", "hig " + "abba " * 50]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), model).collect()
    )
    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 7]
    assert all(
        (row.score, row.bits_per_byte) == (0, None)
        for row in rows
        if row.lang_pred == "und"
    )
    assert all(
        row.lang_pred in ALPHABETS and 0.5 <= row.score <= 1
        for row in rows
        if row.lang_pred != "und"
    )
    assert rows[-1].lang_pred == "aa"


def test_filter_keeps_rows_unchanged_and_rejects_unknown_scripts(spark, model):
    rows = [
        (1, "cab bead", 7),
        (1, "cab bead", 7),
        (None, "high fig", 8),
        (2, "漢字漢字漢字", 9),
        (3, None, 9),
    ]
    docs = documents(spark, rows, "score int")
    filtered_df = filter_identified_languages(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(
        filtered_df, "doc_id", "text", "score"
    ) == collect_sorted_rows(rows[:3])


def test_handles_ties_pruned_trees_and_missing_labels(spark):
    same_text_df = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "yy")], "lang string"
    )
    predictions_df = identify_languages(
        same_text_df, fit_language_model(same_text_df, max_nodes=24)
    )
    assert (
        collect_sorted_rows(predictions_df, "lang_pred", "score") == [("yy", 0.5)] * 2
    )
    empty_df = documents(spark, [], "lang string")
    empty_model = fit_language_model(empty_df)
    assert (
        collect_sorted_rows(identify_languages(same_text_df, empty_model), "lang_pred")
        == [("und",)] * 2
    )
    assert identify_languages(empty_df, empty_model).count() == 0


def test_duplicate_texts_do_not_bias_model(spark):
    rows = [(1, "abra cadabra", "aa"), (2, "accept all cookies", "aa")]
    docs, duplicated_df = (
        documents(spark, rows + rows[1:] * num_copies, "lang string")
        for num_copies in (0, 500)
    )
    expected_df, actual_df = (
        identify_languages(docs, fit_language_model(train_df))
        for train_df in (docs, duplicated_df)
    )
    assert collect_sorted_rows(
        actual_df, "doc_id", "bits_per_byte"
    ) == collect_sorted_rows(expected_df, "doc_id", "bits_per_byte")


def test_duplicate_texts_do_not_skew_training_sample(spark):
    rng = random.Random(17)
    rows = [
        (n, generate_text(rng, 20, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 8)
    ]
    docs, duplicated_df = (
        documents(spark, rows + rows[:1] * num_copies, "lang string")
        for num_copies in (0, 5_000)
    )
    models = (
        fit_language_model(train_df, rows_per_language=5)
        for train_df in (docs, duplicated_df)
    )
    baseline, with_duplicates = (
        collect_sorted_rows(
            identify_languages(docs, m), "doc_id", "lang_pred", "bits_per_byte"
        )
        for m in models
    )
    assert with_duplicates == baseline
    assert {row[:2] for row in baseline} == {(n, lang) for n, _, lang in rows}


def test_learns_every_label_at_high_cardinality(spark):
    rng = random.Random(18)
    rows = [(n, generate_text(rng, 8), f"l{n}") for n in range(510)] + [
        (999, "漢字漢字漢字", "zz")
    ]
    docs = documents(spark, rows, "lang string")
    fitted_model = fit_language_model(docs)
    assert (
        len(fitted_model.trees)
        == filter_identified_languages(docs, fitted_model).count()
        == 511
    )
    assert all(
        row.lang_pred == row.lang
        for row in identify_languages(docs, fitted_model).collect()
    )


def test_held_out_accuracy(spark, small_data):
    rows = document_languages(spark, small_data).join(
        spark.read.parquet(f"{small_data}/documents.parquet"), "doc_id"
    )
    rows = rows.select("doc_id", "held_out", "lang", "lang_pred").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang == row.lang_pred for row in rows if row.held_out]) >= 0.97
