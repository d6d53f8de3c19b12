"""Property-based tests. Each example is a whole table, because a Spark job per row is too slow."""

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platbook.functions.address import DIRECTIONS, STREET_TYPES, split_address_line
from platbook.operators.history import HistorySpec, collapse_entities, collapse_runs
from platbook.sources.fixed_width import LINE_SCHEMA, parse_fixed_width
from platbook.sources.manifest import Delivery
from tests.support import assert_rows_equal, create_dataframe, quarter

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)

ADDRESS_TOKENS = [
    *DIRECTIONS,
    *DIRECTIONS.values(),
    *STREET_TYPES,
    *STREET_TYPES.values(),
    "7",
    "12B",
    "1/2",
    "NE",
    "OAK",
]


def reference_parse_address(tokens):
    tokens = list(tokens)
    house_number = tokens.pop(0) if re.fullmatch("[0-9]+[A-Z]?", tokens[0]) else ""

    def pop_component(position, abbreviations):
        if len(tokens) < 2 or tokens[position] not in {
            *abbreviations,
            *abbreviations.values(),
        }:
            return ""
        token = tokens.pop(position)
        return abbreviations.get(token, token)

    street_type = pop_component(-1, STREET_TYPES)
    direction = pop_component(0, DIRECTIONS)
    return house_number, direction, " ".join(tokens), street_type


@property_test_settings
@given(
    st.lists(
        st.lists(st.sampled_from(ADDRESS_TOKENS), min_size=1, max_size=4),
        min_size=100,
        max_size=150,
    )
)
def test_split_address_line_matches_reference_parser(spark, token_lists):
    rows = [
        (row_id, ".,\t ".join(tokens).title())
        for row_id, tokens in enumerate(token_lists)
    ]
    actual_df = create_dataframe(spark, "number int, line string", rows).select(
        "number", *split_address_line(F.col("line"))
    )
    assert_rows_equal(
        actual_df,
        [
            (row_id, *reference_parse_address(tokens))
            for row_id, tokens in enumerate(token_lists)
        ],
    )


@property_test_settings
@given(st.data(), st.lists(st.integers(1, 6), min_size=1, max_size=5))
def test_fixed_width_fields_round_trip(spark, data, widths):
    record_strategy = st.tuples(
        *(st.text("0A \té𝄞", max_size=width) for width in widths)
    )
    records = data.draw(st.lists(record_strategy, min_size=20, max_size=40))
    field_names = [f"field {position}" for position in range(len(widths))]
    delivery = Delivery(
        "f", date.min, date.max, {"widths": list(zip(widths, field_names))}
    )
    lines = [
        (0, "f", "".join(map(str.ljust, values, widths)).rstrip(" "))
        for values in records
    ]
    stripped = [[value.strip(" \t") or None for value in values] for values in records]
    assert_rows_equal(
        parse_fixed_width(
            create_dataframe(spark, LINE_SCHEMA, lines), [delivery], field_names
        ).select(*field_names),
        filter(any, stripped),
    )


OBSERVATION_STRATEGY = st.tuples(
    st.sampled_from([None, 1, 2]),
    st.integers(1, 4),
    *[st.sampled_from([None, "a", "b"])] * 2,
)


@property_test_settings
@given(st.lists(OBSERVATION_STRATEGY, min_size=10, max_size=30))
def test_entities_from_runs_match_entities_from_observations(spark, observations):
    rows = [
        (key, *quarter(2024, quarter_num).values(), flag, name)
        for key, quarter_num, flag, name in observations
    ]
    df = create_dataframe(
        spark, "key int, start_date date, end_date date, flag string, name string", rows
    )
    runs = collapse_runs(df.union(df), HistorySpec(["key"], ["flag"], ["name"]))
    assert_rows_equal(
        collapse_entities(runs, ["key"], ["name"]),
        collapse_entities(df, ["key"], ["name"]),
    )
