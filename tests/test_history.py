import random
from datetime import date
from itertools import groupby

from pyspark.sql import functions as F

from platbook.operators.history import (
    HistorySpec,
    collapse_runs,
    compute_quarterly_presence,
    update_runs,
)
from platbook.schemas import CARRIED_COLUMNS, SNAPSHOTS, STATE_COLUMNS, LONG
from platbook.transforms.addresses import state_history, unique_addresses
from tests.support import (
    assert_rows_equal,
    create_dataframe,
    get_physical_plan,
    quarter,
    collect_sorted_rows,
)

SCHEMA = "key long, start_date date, end_date date, flag string, stop long, note string"
TRACKING_CONFIG = HistorySpec(["key"], ["flag", "stop"], ["note"])


def make_snapshot(key, year, quarter_number, flag=None, **fields):
    return {
        "address_key": key,
        **quarter(year, quarter_number),
        "address_vacancy_indicator": flag,
        **fields,
    }


def generate_random_rows(seed, years):
    rng = random.Random(seed)
    return [
        (
            rng.choice([None, 0, 0, rng.randrange(1, 8), rng.randrange(60)]),
            *quarter(rng.choice(years), rng.randint(1, 4)).values(),
            rng.choice([None, "N", "N", "N", "N", "Y"]),
            rng.choice([1, 1, 1, 1, 1, None, rng.randrange(99)]),
            rng.choice([None, "a", "b", "c"]),
        )
        for _ in range(300)
    ]


def reference_run_length_encode(rows):
    """Run-length encode rows in plain Python to produce the expected results."""
    runs = []
    for (key, *state), run in groupby(
        collect_sorted_rows(rows), key=lambda row: (row[0], *row[3:5])
    ):
        _, start_dates, end_dates, _, _, notes = zip(*run)
        runs.append(
            (
                key,
                min(start_dates),
                max(end_dates),
                *state,
                min(filter(None, notes), default=None),
            )
        )
    return runs


def test_runs_span_gaps_treat_null_as_a_value_and_overlap_on_conflicts(spark):
    flags = {
        1: [
            (2022, 1, "N"),
            (2022, 2, "N"),
            (2022, 3, "Y"),
            (2023, 1, "Y"),
            (2023, 2, "N"),
        ],
        2: [(2022, 1, None), (2022, 2, None), (2022, 3, "Y")],
        3: [(2022, 1, "N"), (2022, 1, "Y"), (2022, 2, "Y")],
    }
    runs_df = state_history(
        create_dataframe(
            spark,
            SNAPSHOTS,
            [make_snapshot(key, *row) for key, rows in flags.items() for row in rows],
        )
    )
    assert collect_sorted_rows(
        runs_df, "address_key", "start_date", "end_date", "address_vacancy_indicator"
    ) == [
        (1, date(2022, 1, 1), date(2022, 6, 30), "N"),
        (1, date(2022, 7, 1), date(2023, 3, 31), "Y"),
        (1, date(2023, 4, 1), date(2023, 6, 30), "N"),
        (2, date(2022, 1, 1), date(2022, 6, 30), None),
        (2, date(2022, 7, 1), date(2022, 9, 30), "Y"),
        (3, date(2022, 1, 1), date(2022, 3, 31), "N"),
        (3, date(2022, 1, 1), date(2022, 6, 30), "Y"),
    ]


def test_only_state_column_changes_start_a_new_run(spark):
    rows = []
    for key, column in enumerate([*STATE_COLUMNS, *CARRIED_COLUMNS]):
        overrides = {column: 1 if SNAPSHOTS[column].dataType == LONG else "1"}
        rows += [make_snapshot(key, 2022, 1), make_snapshot(key, 2022, 2) | overrides]
    run_counts_df = (
        state_history(create_dataframe(spark, SNAPSHOTS, rows))
        .groupBy("address_key")
        .count()
    )
    assert [count for _, count in collect_sorted_rows(run_counts_df)] == [2] * len(
        STATE_COLUMNS
    ) + [1] * len(CARRIED_COLUMNS)


def test_unique_addresses_takes_lexicographic_min_per_column(spark):
    rows = [
        make_snapshot(1, 2022, 1, street_num="99", street_name="ASH"),
        make_snapshot(1, 2022, 3, street_num="100", street_name="OAK"),
    ]
    addresses_df = unique_addresses(create_dataframe(spark, SNAPSHOTS, rows))
    assert collect_sorted_rows(
        addresses_df, "street_num", "street_name", "end_date"
    ) == [("100", "ASH", date(2022, 9, 30))]


def test_collapse_runs_matches_reference_run_length_encoding(any_spark):
    rows = generate_random_rows(1, range(2000, 2024))
    assert_rows_equal(
        collapse_runs(create_dataframe(any_spark, SCHEMA, rows), TRACKING_CONFIG),
        reference_run_length_encode(rows),
    )


def test_carried_columns_are_serialized_to_json_before_shuffle(spark):
    plan = get_physical_plan(
        collapse_runs(
            create_dataframe(spark, SCHEMA, generate_random_rows(1, [2000])),
            TRACKING_CONFIG,
        )
    )
    assert "_json#" in plan.split("Exchange")[1]


def test_carried_columns_round_trip_edge_case_values(spark):
    # Synthetic test strings; the last two are intentionally invalid UTF-8.
    byte_strings = [
        None,
        b"",
        b" ",
        b"null",
        b'","\\\n\x00',
        "é𝄞\ufffd".encode(),
        b"\xe9",
        b"\xed\xa0\x80",
    ]
    numbers = [None, 0, -(2**63), 2**63 - 1] * 2
    period = quarter(2022, 1).values()
    rows = [
        (key or None, *period, None, *carried_values)
        for key, carried_values in enumerate(zip(numbers, byte_strings))
    ]
    raw_df = create_dataframe(
        spark, SCHEMA.replace("note string", "note binary"), rows * 2
    )
    input_df = raw_df.withColumn("note", F.col("note").cast("string"))
    runs_df = collapse_runs(input_df, HistorySpec(["key"], ["flag"], ["stop", "note"]))
    assert_rows_equal(runs_df.withColumn("note", F.col("note").cast("binary")), rows)


def test_new_quarters_extend_runs_without_reading_old_snapshots(any_spark):
    old_rows = generate_random_rows(2, range(2000, 2015))
    new_rows = generate_random_rows(3, range(2015, 2024))
    runs_df = create_dataframe(any_spark, SCHEMA, reference_run_length_encode(old_rows))
    fail_on_read_df = create_dataframe(any_spark, SCHEMA, old_rows).where(
        "raise_error('old snapshots were read') IS NULL"
    )
    updated_df = update_runs(
        runs_df,
        create_dataframe(any_spark, SCHEMA, new_rows),
        fail_on_read_df,
        TRACKING_CONFIG,
    )
    assert_rows_equal(updated_df, reference_run_length_encode(old_rows + new_rows))


def test_reissued_and_late_quarters_recompute_only_overlapping_runs(any_spark):
    old_rows = generate_random_rows(4, range(2000, 2012))
    new_rows = generate_random_rows(5, [2003, 2008])[:25]
    replaced_dates = sorted({row[1] for row in new_rows})
    retained_rows = [row for row in old_rows if row[1] not in replaced_dates]
    runs_df, incoming_df, existing_df = (
        create_dataframe(any_spark, SCHEMA, rows)
        for rows in (reference_run_length_encode(old_rows), new_rows, retained_rows)
    )
    assert_rows_equal(
        update_runs(
            runs_df,
            incoming_df,
            existing_df,
            TRACKING_CONFIG,
            replaced_dates,
            len(replaced_dates),
        ),
        reference_run_length_encode(retained_rows + new_rows),
    )


def test_late_arriving_rows_merge_into_or_split_runs(any_spark):
    old_rows = generate_random_rows(7, range(2000, 2012))
    new_rows = generate_random_rows(8, range(1999, 2013))[:80]
    runs_df, incoming_df, existing_df = (
        create_dataframe(any_spark, SCHEMA, rows)
        for rows in (reference_run_length_encode(old_rows), new_rows, old_rows)
    )
    assert_rows_equal(
        update_runs(runs_df, incoming_df, existing_df, TRACKING_CONFIG),
        reference_run_length_encode(old_rows + new_rows),
    )


def test_quarterly_presence_spans_any_number_of_years(spark):
    rows = generate_random_rows(6, [1, 1969, 2015, 2016, 2031, 2032, 9998])
    presence_df = compute_quarterly_presence(
        create_dataframe(spark, SCHEMA, rows), ["key"], flagged=F.col("flag") == "Y"
    )
    flagged = {row[:2] for row in rows if row[3] == "Y"}
    assert_rows_equal(
        presence_df,
        {(*row[:2], row[:2] in flagged) for row in rows if row[0] is not None},
    )
