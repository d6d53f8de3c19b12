import random
import string
from itertools import combinations

import duckdb
import pytest

from platbook.llm.components import star_components
from platbook.llm.minhash import MinHash
from platbook.llm.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from platbook.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import assert_rows_equal, create_dataframe, collect_sorted_rows


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force(rows, shingle_size):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(
            (text or "").translate(
                str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
            )
        )
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def generate_near_duplicates(rng):
    """Generate a large cluster with outliers, a chain of cumulative edits, and distinct pages sharing a template."""

    def replace_random_words(words, num_edits):
        positions = set(rng.sample(range(len(words)), num_edits))
        return [
            generate_text(rng, 1) if i in positions else word
            for i, word in enumerate(words)
        ]

    base = generate_text(rng, 100).split()
    chain = [generate_text(rng, 100).split()]
    template = generate_text(rng, 70)
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    cluster = [
        replace_random_words(base, rng.choice([0, 1, 1, 2, 4, 6, 7])) for _ in range(90)
    ]
    pages = [f"{template} {generate_text(rng, 12)}" for _ in range(40)]
    return [
        *map(" ".join, cluster + chain),
        *pages,
        *(f"{page} again" for page in pages[:15]),
    ]


@pytest.mark.parametrize(
    "length, block_size",
    [(2, BlockSize()), (2, BlockSize(7)), (5, BlockSize(20, 4_000))],
)
def test_clusters_match_brute_force(cramped_spark, length, block_size):
    rng = random.Random(length)
    texts = (
        generate_near_duplicates(rng)
        + EDGE_CASE_TEXTS
        + EDGE_CASE_TEXTS[:4]
        + ["WORD", "É", "é", f"{EDGE_CASE_TEXTS[-1]} and more"]
    )
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    result = find_near_duplicate_clusters(
        documents(cramped_spark, rows), MinHash(length), block_size
    )
    assert_rows_equal(result, brute_force(rows, length))


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(400):
        words = [f"w{pair_id}x{i}" for i in range(101)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 81 - pair_id % 2])),
        ]
    result = find_near_duplicate_clusters(documents(spark, rows), MinHash(2))
    assert collect_sorted_rows(result.where("NOT kept"), "doc_id", "component_id") == [
        (n + 1, n) for n in range(0, 800, 4)
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, "b"), (None, "a"), (4, None)],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (1, "a"),
        (1, "a"),
        (4, None),
    ]
    assert find_near_duplicate_clusters(documents(spark, [])).count() == 0


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError):
        MinHash(threshold=0.5)


def test_star_components_handles_paths_hubs_and_random_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200)), (5, 5)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(110)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(400), edges).items()
        if node != root
    ]
    assert_rows_equal(
        star_components(
            create_dataframe(spark, "node long, parent long", edges + edges[:9])
        ),
        expected,
    )


def test_sample_corpus_matches_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        assert_rows_equal(
            near_duplicates(spark, small_data),
            connection.sql(NEAR_DUPLICATES_SQL).fetchall(),
        )
