"""Test the generic operators against plain Python reference implementations."""

import random
from itertools import pairwise, product
from statistics import median

import pytest
from pyspark.sql import functions as F

from platbook.operators import graph, incremental, similarity
from platbook.operators.linkage import MatchRule, Side, link_records
from platbook.operators.ordered import carry_across_tasks, carry_in_one_task
from platbook.operators.ranges import RangeIndex
from platbook.operators.ranking import exact_median, first_per_group
from platbook.operators.skew import HotKeys, skew_join
from platbook.schemas import LONG, build_schema
from platbook.sources.table import Table
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    collect_sorted_rows,
)


def test_skew_join_lets_aqe_split_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 60_000, 1, 8).withColumn(
        "key", F.expr("if(id % 10 = 0, id, 1)")
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.sum("id"), F.max("count")
    )
    assert joined_df.collect()[0][1] == 54_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_skew_join_matches_int_and_long_keys(spark):
    df = create_dataframe(spark, "key int", [(1,), (None,)])
    lookup_df = create_dataframe(spark, "key long, value int", [(1, 5), (None, 6)])
    assert collect_sorted_rows(skew_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, 5),
    ]


def test_null_is_detected_as_hot_key(cramped_spark):
    df = create_dataframe(
        cramped_spark, "key long", [(None,)] * 20 + [(1,)] * 20 + [(2,)]
    )
    regular_df, hot_df = HotKeys.of(df, ["key"]).split(df)
    assert collect_sorted_rows(regular_df) == [(2,)] and hot_df.count() == 40


def test_first_per_group_discards_rows_before_the_shuffle(spark):
    plan = get_physical_plan(
        first_per_group(
            spark.range(9).withColumn("key", F.col("id") % 2), ["key"], ["id"]
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("carry", [carry_in_one_task, carry_across_tasks])
@pytest.mark.parametrize("reverse", [False, True])
def test_carry_propagates_last_non_null_value(cramped_spark, carry, reverse):
    rng = random.Random(1)
    keys = rng.choices([None, 1, 2], weights=[4, 1, 1], k=300)
    rows = [
        (key, position, position if rng.random() < 0.03 else None)
        for position, key in enumerate(keys)
    ]
    expected, last_by_key = [], {}
    for key, position, value in reversed(rows) if reverse else rows:
        expected.append((key, position, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    df = create_dataframe(cramped_spark, "key int, at int, value int", rows)
    assert_rows_equal(
        carry(df, ["key"], ["at"], "carried", F.col("value"), reverse), expected
    )


def test_exact_median(spark):
    rng = random.Random(2)
    groups = {
        size
        or None: [
            rng.choice([0.0, 1e5, 1e5 + rng.random(), rng.uniform(-9, 1e6)])
            for _ in range(size + 1)
        ]
        for size in range(40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = exact_median(
        create_dataframe(spark, "key int, value double", rows), ["key"], "value"
    )
    assert_rows_equal(
        medians_df, [(key, median(values)) for key, values in groups.items()]
    )


def test_range_index_returns_narrowest_containing_range(spark):
    rng = random.Random(3)
    lower_bounds = rng.choices(range(-50, 2500), k=40)
    intervals = [
        (low, low + rng.choice([-5, 0, 9, 99, rng.randrange(900)]))
        for low in lower_bounds
    ]
    intervals += [(1000, 1999), (None, 5), (2900, 2**63 - 1), (-(2**63), 3)]
    numbers = [*range(3000), 999_999_999]
    ranges_df = create_dataframe(
        spark,
        "street int, id int, low long, high long",
        [(1, id, *interval) for id, interval in enumerate(intervals)],
    )
    numbers_df = create_dataframe(
        spark,
        "street int, number long",
        [(1, number) for number in [*numbers, None]] + [(2, 1500)],
    )
    matches_by_number = {
        number: [
            (high - low, id)
            for id, (low, high) in enumerate(intervals)
            if low is not None and low <= number <= high
        ]
        for number in numbers
    }
    matched_df = RangeIndex.of(ranges_df, ["street"], "low", "high", "id").narrowest(
        numbers_df, "number"
    )
    assert_rows_equal(
        matched_df.select("number", "id"),
        [
            (number, min(matches)[1])
            for number, matches in matches_by_number.items()
            if matches
        ],
    )


def test_link_records_keeps_unmatched_rows_from_both_sides(spark):
    address_schema = "number string, direction string, name string, kind string"
    maple = ("10", "E", "MAPLE", "ST")
    oak = ("", "", "OAK", "ST")
    mail_rows = [
        (1, *maple),
        (2, *maple),
        (3, "10", "", "MAPLE", "ST"),
        (4, *oak),
        (5, "20", "", "OAK", "ST"),
    ]
    parcel_rows = [
        ("A", *maple),
        ("B", *maple),
        ("C", *oak),
        ("C", *oak),
        ("D", "20", "", "OAK", "AVE"),
    ]
    links_df = link_records(
        Side(
            create_dataframe(spark, f"key int, {address_schema}", mail_rows),
            "key",
            "mail_",
        ),
        Side(
            create_dataframe(spark, f"lot string, {address_schema}", parcel_rows),
            "lot",
            "roll_",
        ),
        MatchRule(on=["number", "direction", "name"], required=["number", "name"]),
    )
    matched = [(1, "A", 1.0), (2, "A", 1.0), (5, "D", 1.0)]
    unmatched = [
        (3, None, None),
        (4, None, None),
        (None, "B", None),
        (None, "C", None),
        (None, "C", None),
    ]
    assert_rows_equal(links_df.select("key", "lot", "match_score"), matched + unmatched)


def test_pending_rows_and_backlog(spark):
    source_df = create_dataframe(
        spark, "key int, line int", [(1, 1), (2, 3), (2, 2), (3, 4), (None, 5)]
    )
    target_df = create_dataframe(spark, "key int", [(1,), (None,)])
    assert collect_sorted_rows(
        incremental.get_pending_rows(source_df, target_df, ["key"]), "key"
    ) == [(None,), (2,), (2,), (3,)]
    assert collect_sorted_rows(
        incremental.get_pending_rows(
            source_df, target_df, ["key"], "line != 4", ["line"]
        )
    ) == [(None, 5), (2, 2)]
    assert incremental.get_pending_rows(source_df, None, ["key"]).count() == 5
    assert incremental.backlog(
        source_df, target_df, ["key"], late=F.col("line") > 3
    ).collect() == [(5, 2, 4, 2, 3)]
    assert incremental.backlog(source_df, None, ["key"]).collect() == [(5, 0, 5, 5)]
    assert (
        incremental.estimate_backlog(source_df, target_df),
        incremental.estimate_backlog(target_df, source_df),
    ) == (3, 0)


def test_processing_resumes_after_the_last_saved_batch(spark, tmp_path):
    target = Table(spark, str(tmp_path), build_schema(id=LONG, square=LONG))

    def add_square(df):
        return df.withColumn("square", F.col("id") * F.col("id"))

    def fail_after_first_batch(df):
        if not target.is_empty():
            raise OSError("stopped")
        return add_square(df)

    with pytest.raises(OSError):
        incremental.process_pending(
            spark.range(30), target, ["id"], fail_after_first_batch, batch_rows=10
        )
    assert (
        incremental.process_pending(
            spark.range(30), target, ["id"], add_square, batch_rows=10
        )
        == 20
    )
    assert (
        incremental.process_pending(
            spark.range(30), target, ["id"], add_square, batch_rows=10
        )
        == 0
    )
    assert collect_sorted_rows(target.read()) == [
        (number, number**2) for number in range(30)
    ]


def generate_random_strings(seed, count):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("ABÉ", k=rng.randrange(1, 9))) for _ in range(count)}
    )


def edits(a, b):
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(
                    previous_row[j] + 1,
                    row[-1] + 1,
                    previous_row[j - 1] + (char_a != char_b),
                )
            )
    return row[-1]


class TestSimilarText:
    left, right = generate_random_strings(4, 150), generate_random_strings(5, 150)

    @pytest.fixture
    def sides(self, spark):
        return create_dataframe(spark, "a string", zip(self.left)), create_dataframe(
            spark, "b string", zip(self.right)
        )

    @pytest.mark.parametrize("limit", [1, 2, 3])
    def test_edit_distance_join(self, sides, limit):
        expected = [
            (a, b, edits(a, b))
            for a, b in product(self.left, self.right)
            if edits(a, b) <= limit
        ]
        assert_rows_equal(
            similarity.edit_distance_join(*sides, [], "a", "b", limit), expected
        )

    def test_typo_pairs(self, sides):
        def get_transpositions(text):
            return {
                text[:i] + text[i + 1] + text[i] + text[i + 2 :]
                for i in range(len(text) - 1)
            } - {text}

        expected = [
            (a, b)
            for a, b in product(self.left, self.right)
            if edits(a, b) == 1 or b in get_transpositions(a)
        ]
        assert_rows_equal(similarity.find_typo_pairs(*sides, "a", "b"), expected)

    def test_finds_typos_at_any_position_in_long_strings(self, spark):
        texts = [
            "".join(chr(start_codepoint + n) for n in range(start_codepoint // 100))
            for start_codepoint in (19_900, 20_000, 20_100, 20_200)
        ]
        typo_pairs = {
            (text, text[:i] + replacement + text[i + 2 :])
            for text in texts
            for i, (char, next_char) in enumerate(pairwise(text))
            for replacement in (
                char,
                next_char,
                next_char + char,
                char + "?",
                "?" + char + next_char,
            )
        }
        originals_df = create_dataframe(spark, "a string", zip(texts))
        typos_df = create_dataframe(spark, "a string, b string", typo_pairs)
        assert_rows_equal(
            similarity.find_typo_pairs(originals_df, typos_df, "a", "b"), typo_pairs
        )

    @pytest.mark.parametrize("threshold", [0.3, 0.5])
    def test_trigram_join(self, sides, threshold):
        def jaccard(*texts):
            a, b = (
                {f" {text} "[i : i + 3] for i in range(len(text))} for text in texts
            )
            return len(a & b) / len(a | b)

        expected = [
            (a, b, jaccard(a, b))
            for a, b in product(self.left, self.right)
            if jaccard(a, b) >= threshold
        ]
        assert_rows_equal(
            similarity.trigram_join(*sides, "a", "b", threshold), expected
        )


def test_connected_components_handles_long_chains_and_star_graphs(any_spark):
    rng = random.Random(6)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:398]
    pair = nodes[398:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        tuple(pair),
        tuple(pair),
        (None, 5),
    ]
    rng.shuffle(edges)
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        graph.connected_components(
            create_dataframe(any_spark, "node long, parent long", edges)
        ),
        expected,
    )


def test_find_roots_returns_root_and_depth(any_spark):
    rng = random.Random(7)
    expected = [(0, None, 0, 0)]
    for node in range(1, 150):
        parent, _, root, depth = rng.choice(expected[-2:])
        expected.append(
            (node, None, node, 0) if node % 60 == 0 else (node, parent, root, depth + 1)
        )
    edges_df = create_dataframe(
        any_spark,
        "node long, parent long",
        rng.sample([row[:2] for row in expected], len(expected)),
    )
    assert_rows_equal(graph.find_roots(edges_df, "node", "parent"), expected)


@pytest.mark.parametrize("links", [[(1, 2), (2, 1)], [(1, 9)]])
def test_find_roots_rejects_cycles_and_unknown_parents(spark, links):
    with pytest.raises(ValueError, match="cycle"):
        graph.find_roots(
            create_dataframe(spark, "node long, parent long", links).coalesce(1),
            "node",
            "parent",
        )
