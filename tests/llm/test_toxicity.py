import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from platbook.llm.block_max import BlockMaxIndex
from platbook.llm.queries import toxicity_scores
from platbook.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_dataframe, collect_sorted_rows

# Synthetic words used as placeholders for insults.
INSULTS = ["grobnik", "zlurfer", "snarkle", "vexmoor"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 10, 2_000])
def test_index_top_k_matches_brute_force(k):
    rng = random.Random(k)

    def generate_vector():
        terms = sorted(
            set(
                rng.choices(
                    range(40),
                    [1 / (1 + term) for term in range(40)],
                    k=rng.randrange(6),
                )
            )
        )
        return tuple(terms), tuple(rng.randint(1, 8) / 8 for _ in terms)

    vectors = sorted(generate_vector() for _ in range(1_000))
    index = BlockMaxIndex(vectors, block_size=8)
    for query in (generate_vector() for _ in range(60)):
        query_weights = dict(zip(*query))
        scores = [
            sum(query_weights.get(term, 0) * weight for term, weight in zip(*vector))
            for vector in vectors
        ]
        expected = sorted((-score, row) for row, score in enumerate(scores) if score)[
            :k
        ]
        assert [
            (-score, row) for row, score in zip(*index.nearest(query, k))
        ] == expected


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus where every fifth text is toxic, plus 40 near-duplicates of one whose other words are benign."""
    rng = random.Random(12)
    texts = [
        " ".join([generate_text(rng, 60), *rng.choices(INSULTS, k=3 * (n % 5 == 0))])
        for n in range(400)
    ]
    return [(n, text, int(n % 5 == 0)) for n, text in enumerate(texts)] + [
        (500 + n, f"{texts[0]} copy{n}", 1) for n in range(40)
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, toxic) for doc_id, _, toxic in corpus if not 300 <= doc_id < 400]
    edge_case_labels = [(None, 1), (1, None), (5, 0), (5, 1), (9_999, 1)]
    docs = documents(spark, [*corpus, (None, "grobnik", 0)], "toxic int")
    return fit_toxicity_model(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, labels + edge_case_labels),
        examples_per_class=150,
    )


def test_term_selection_ignores_near_duplicates_and_idf_uses_all_documents(
    model, corpus
):
    assert set(model.space.dimensions) == set(INSULTS)
    doc_frequency = 1 + sum("grobnik" in text for _, text, _ in corpus)
    expected = 1 + math.log((2 + len(corpus)) / (1 + doc_frequency))
    assert model.space.weights[model.space.dimensions["grobnik"]] == pytest.approx(
        expected
    )


def test_unseen_texts_are_scored_with_evidence(spark, model, corpus):
    labels = {doc_id: toxic for doc_id, _, toxic in corpus}
    for row in score_toxicity(
        documents(spark, corpus[300:400], "score int"), model
    ).collect():
        assert abs(row.score - labels[row.doc_id]) < 0.15
        assert set(row.terms) == set(INSULTS) & set(row.text.split())
        assert (
            row.evidence[0].toxic
            == labels[row.evidence[0].example_id]
            == labels[row.doc_id]
        )


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(spark, model):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + " GROBNIK, zlurfer! Snarkle." * 5]
    scores = [
        row.score
        for row in sorted(
            score_toxicity(documents(spark, enumerate(texts)), model).collect()
        )
    ]
    assert all(0 <= score < 0.1 for score in scores[:-1]) and scores[-1] > 0.7


def test_rare_terms_are_downweighted(spark, corpus):
    rng = random.Random(19)
    # "quibnax" is a synthetic insult that appears in only three labeled examples.
    rare_term_rows = [
        (700 + n, f"{generate_text(rng, 60)} quibnax quibnax quibnax", 1)
        for n in range(4)
    ]
    docs = documents(spark, corpus[:400] + rare_term_rows, "toxic int")
    fitted_model = fit_toxicity_model(docs, docs.where("doc_id != 703"))
    scored = sorted(
        score_toxicity(
            documents(spark, rare_term_rows, "toxic int"), fitted_model
        ).collect()
    )
    assert all(
        row.score > 0.7 and row.evidence[0].example_id in (700, 701, 702)
        for row in scored[:3]
    )
    assert scored[3].weak_terms.count("quibnax") == 1 and all(
        example.toxic for example in scored[3].evidence
    )
    assert (
        0
        < fitted_model.space.weights[fitted_model.space.weak_dimensions["quibnax"]]
        < 1 + math.log(405 / 5)
    )


def test_handles_no_labels_single_class_and_empty_input(spark):
    docs = documents(spark, [(1, "some text"), (2, "other words")])
    untrained_model = fit_toxicity_model(
        docs.limit(0), create_dataframe(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted_rows(score_toxicity(docs, untrained_model), "score") == [
        (0.5,),
        (0.5,),
    ]
    assert score_toxicity(docs.limit(0), untrained_model).count() == 0
    single_class_model = fit_toxicity_model(
        docs, create_dataframe(spark, LABEL_SCHEMA, [(1, 0), (2, 0)])
    )
    assert all(
        row.score < 0.5 for row in score_toxicity(docs, single_class_model).collect()
    )


def test_duplicate_ids_respect_examples_per_class_limit(spark):
    rng = random.Random(15)
    docs = documents(
        spark,
        [
            *((1, generate_text(rng, 9)) for _ in range(300)),
            (1, None),
            (2, "other words"),
        ],
    )
    fitted_model = fit_toxicity_model(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, [(1, 1), (2, 0)]),
        examples_per_class=1,
    )
    assert fitted_model.counts.sum(axis=0).tolist() == [1, 1]


def test_held_out_precision_recall_and_calibration(spark, large_data):
    labels = spark.read.parquet(f"{large_data}/labels.parquet")
    rows = toxicity_scores(spark, large_data).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    confusion_matrix = Counter((row.toxic, row.predicted) for row in held_out)
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert np.mean([(row.score - row.toxic) ** 2 for row in held_out]) < 0.02
