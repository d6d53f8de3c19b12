"""Toxicity scoring with a weighted k-nearest-neighbours classifier using TF-IDF cosine similarity.

Abuse is often just a few words in a long text, so neighbours over the full vocabulary would only share its topic.
The vectors therefore have one dimension per term associated with the toxic label (feature selection, as in Yang and
Pedersen 1997), plus one for text length, which keeps a single toxic term from looking like many. The neighbour
search is exact, and scoring takes one pass without a shuffle.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.llm.batches import with_computed_columns
from platbook.llm.block_max import BlockMaxIndex, SparseVector
from platbook.llm.minhash import MinHash
from platbook.operators.graph import links_by_shared_value
from platbook.sources.scratch import materialize

TERM_PATTERN = re.compile(r"\w+")

# A term is selected if it is at least MIN_LIFT times as frequent in toxic examples as in clean ones. It gets full
# weight once its G statistic reaches FULL_STRENGTH_G_SCORE (one term in ten thousand does so by chance). Most weaker
# terms are noise, so their weight falls steeply, with the cube of the statistic.
MIN_LIFT = 8
FULL_STRENGTH_G_SCORE = 15.0

# Weight of the length dimension, used in place of a term's inverse document frequency.
LENGTH_WEIGHT = 0.3

# A neighbour's vote has weight cosine / (1 - cosine + NEAREST_DISTANCE). The total weight is smoothed by adding 1.
NEAREST_DISTANCE = 0.05

EVIDENCE_EXAMPLES = 3


@dataclass(frozen=True)
class TermSpace:
    """Weighted feature space. Dimensions are ordered as strong terms, weak terms, then text length."""

    dimensions: Mapping[str, int]
    weak_dimensions: Mapping[str, int]
    weights: Sequence[float]

    @cached_property
    def all_dimensions(self) -> Mapping[str, int]:
        return {**self.dimensions, **self.weak_dimensions}

    def vector(self, text: str | None) -> SparseVector:
        """Return the L2-normalized vector of (1 + log count) * weight, or an empty vector if there are no tokens."""
        terms = _tokenize(text)
        if not terms:
            return (), ()
        counts = Counter(
            map(
                self.all_dimensions.get, filter(self.all_dimensions.__contains__, terms)
            )
        )
        counts[len(self.all_dimensions)] = len(terms)
        indices = tuple(sorted(counts))
        weights = [(1 + math.log(counts[dim])) * self.weights[dim] for dim in indices]
        norm = math.hypot(*weights)
        return indices, tuple(weight / norm for weight in weights)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and calibration parameters. Examples with identical vectors share an index row.

    Each row stores `counts` of its clean and toxic examples, and one exemplar to report as evidence.
    """

    space: TermSpace
    index: BlockMaxIndex
    counts: np.ndarray
    exemplars: Sequence[Mapping[str, int]]
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(
        self, vector: SparseVector, left_out: tuple[int, int] | None = None
    ) -> tuple[float, list[dict]]:
        """Return the weighted toxic vote share and nearest examples. `left_out` holds out one (row, label) vote."""
        rows, cosines = self.index.nearest(vector, self.neighbours + 1)
        counts = self.counts[rows]
        if left_out:
            counts[rows == left_out[0], left_out[1]] -= 1
        sizes = counts.sum(axis=1)
        votes_per_row = np.diff(
            np.minimum(np.cumsum(sizes), self.neighbours), prepend=0
        )
        weights = votes_per_row * cosines / (1 - cosines + NEAREST_DISTANCE)
        evidence = [
            {**self.exemplars[row], "cosine": cosine}
            for row, cosine in zip(rows[:EVIDENCE_EXAMPLES], cosines)
        ]
        return (
            float(
                weights @ (counts[:, 1] / np.maximum(sizes, 1)) / (weights.sum() + 1)
            ),
            evidence,
        )

    def predict(self, column: pa.Array) -> dict[str, Sequence]:
        vectors = [self.space.vector(text) for text in column.to_pylist()]
        results = {vector: self.vote(vector) for vector in set(vectors)}
        votes, evidence = zip(*(results[vector] for vector in vectors))
        vocabulary = list(self.space.all_dimensions)
        n_strong = len(self.space.dimensions)
        return {
            "score": _sigmoid(self.slope * np.array(votes) + self.intercept),
            "terms": [
                [vocabulary[dim] for dim in indices[:-1] if dim < n_strong]
                for indices, _ in vectors
            ],
            "weak_terms": [
                [vocabulary[dim] for dim in indices[:-1] if dim >= n_strong]
                for indices, _ in vectors
            ],
            "evidence": evidence,
        }


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 5_000,
    n_neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on `labels` (doc_id, toxic), using at most `examples_per_class` documents per class.

    Document frequencies are computed over all of `docs`. Near-duplicate examples count once, since otherwise all
    their words would appear predictive. Labels that are null or have no text are ignored, conflicting labels
    resolve to toxic, and rows with the same id are deduplicated to the longest text. Scores are calibrated on
    leave-one-out votes and corrected to the true class priors. With no examples, every text scores 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    examples, class_sizes = _sample_examples(texts, labels, examples_per_class)
    space = _apply_idf_weights(texts, _select_terms(examples))

    def vectorize(column: pa.Array) -> dict[str, Sequence]:
        return dict(
            zip(("present", "weights"), zip(*map(space.vector, column.to_pylist())))
        )

    by_vector = defaultdict(list)
    vectorized = with_computed_columns(
        examples, "text", "present array<int>, weights array<double>", vectorize
    ).drop("text")
    for example in sorted(vectorized.collect()):
        by_vector[tuple(example.present), tuple(example.weights)].append(example)
    # Terms are indexed by descending strength, so sorting groups examples with the same strong terms.
    vectors = sorted(by_vector)
    counts = np.array(
        [np.bincount([e.toxic for e in by_vector[v]], minlength=2) for v in vectors],
        int,
    ).reshape(-1, 2)
    majority_examples = (
        next(e for e in by_vector[v] if e.toxic == label)
        for v, label in zip(vectors, counts.argmax(axis=1))
    )
    exemplars = [
        {"example_id": example.doc_id, "toxic": example.toxic}
        for example in majority_examples
    ]
    model = ToxicityModel(
        space, BlockMaxIndex(vectors), counts, exemplars, n_neighbours
    )
    return _calibrate(model, vectors, class_sizes)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the probability `score`, the text's strong `terms` and `weak_terms`, and the nearest examples as `evidence`.

    Only `text` is read, case-insensitively and without truncation. A text that is null or has no words has no
    neighbours and gets the lowest score. Identical examples share their votes. Rows are scored independently.
    """
    evidence_type = "array<struct<example_id: long, toxic: int, cosine: double>>"
    schema = f"score double, terms array<string>, weak_terms array<string>, evidence {evidence_type}"
    return with_computed_columns(docs, "text", schema, model.predict)


def _tokenize(text: str | None) -> list[str]:
    return TERM_PATTERN.findall((text or "").lower())


def _sample_examples(
    texts: DataFrame, labels: DataFrame, examples_per_class: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a deduplicated, stratified sample of (doc_id, text, toxic) and the class sizes before sampling."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("toxic"),
    )
    valid_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    valid_labels = materialize(valid_labels.join(texts, "doc_id", "left_semi"))
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    sampled_texts = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    longest_text = F.max(F.struct(F.length("text"), "text"))["text"].alias("text")
    sample = materialize(
        MinHash(shingle_words=2).sketch(
            sampled_texts.groupBy("doc_id", "toxic").agg(longest_text)
        )
    )
    banded = sample.select("doc_id", "toxic", F.explode("bands").alias("band"))
    duplicates = links_by_shared_value(banded, "doc_id", ["toxic", "band"]).where(
        F.col("node") != F.col("parent")
    )
    deduplicated = sample.where(F.col("n_shingles") > 0).join(
        duplicates, F.col("doc_id") == F.col("node"), "left_anti"
    )
    return materialize(deduplicated.select("doc_id", "text", "toxic")), np.array(
        [class_sizes.get(0, 0), class_sizes.get(1, 0)]
    )


def _select_terms(examples: DataFrame) -> dict[str, float]:
    """Return the terms overrepresented in toxic examples, with strengths capped at 1, strongest first."""
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()

    def extract_distinct_terms(column: pa.Array) -> dict[str, Sequence]:
        return {"terms": [list(set(_tokenize(text))) for text in column.to_pylist()]}

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (count_a + count_b))).otherwise(0)
            for count in (count_a, count_b)
        )

    tokenized = with_computed_columns(
        examples, "text", "terms array<string>", extract_distinct_terms
    )
    exploded = tokenized.select("toxic", F.explode("terms").alias("term"))
    term_counts = exploded.groupBy("term").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")
    )
    toxic = F.col("in_toxic")
    clean = F.col("in_clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    g_score = 2 * (
        split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    high_lift_terms = term_counts.where(
        (toxic * n_clean >= MIN_LIFT * clean * n_toxic) & (toxic * n_clean > 0)
    )
    ranked = high_lift_terms.select("term", g_score.alias("g")).orderBy(
        F.desc("g"), "term"
    )
    return {
        row.term: min(row.g / FULL_STRENGTH_G_SCORE, 1) ** 3 for row in ranked.collect()
    }


def _apply_idf_weights(texts: DataFrame, strengths: Mapping[str, float]) -> TermSpace:
    """Weight each term by its strength times its smoothed IDF over all documents."""
    dimensions = {term: dim for dim, term in enumerate(strengths)}

    def extract_dimensions(column: pa.Array) -> dict[str, Sequence]:
        terms_per_doc = (
            dimensions.keys() & _tokenize(text) for text in column.to_pylist()
        )
        return {
            "present": [
                [*map(dimensions.get, doc_terms), len(dimensions)]
                for doc_terms in terms_per_doc
            ]
        }

    exploded = with_computed_columns(
        texts, "text", "present array<int>", extract_dimensions
    ).select(F.explode("present").alias("dimension"))
    doc_freq = Counter(dict(exploded.groupBy("dimension").count().collect()))
    idf = [
        1 + math.log((1 + doc_freq[len(strengths)]) / (1 + doc_freq[dim]))
        for dim in range(len(strengths))
    ]
    strong = {term: dim for term, dim in dimensions.items() if strengths[term] == 1}
    weak = {term: dim for term, dim in dimensions.items() if term not in strong}
    return TermSpace(
        strong,
        weak,
        [
            *(strengths[term] * idf[dim] for term, dim in dimensions.items()),
            LENGTH_WEIGHT,
        ],
    )


def _calibrate(
    model: ToxicityModel, vectors: Sequence[SparseVector], class_sizes: np.ndarray
) -> ToxicityModel:
    """Fit Platt scaling on leave-one-out votes, then correct the intercept for the per-class sampling rates."""
    rows, labels = np.nonzero(model.counts)
    votes = [
        model.vote(vectors[row], left_out=(row, label))[0]
        for row, label in zip(rows, labels)
    ]
    n_sampled = model.counts.sum(axis=0)
    weights = model.counts[rows, labels]
    targets = np.where(
        labels, (n_sampled[1] + 1) / (n_sampled[1] + 2), 1 / (n_sampled[0] + 2)
    )
    design = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(2)
    ridge = 1e-3
    for _ in range(50):
        fitted = _sigmoid(design @ coefs)
        hessian = design.T @ (
            design * (weights * fitted * (1 - fitted))[:, None]
        ) + ridge * np.eye(2)
        coefs += np.linalg.solve(
            hessian, design.T @ (weights * (targets - fitted)) - ridge * coefs
        )
    clean_rate, toxic_rate = (n_sampled + 1) / (class_sizes + 1)
    return replace(
        model,
        slope=max(coefs[0], 0.0),
        intercept=coefs[1] + math.log(clean_rate / toxic_rate),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
