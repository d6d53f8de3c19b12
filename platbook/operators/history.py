"""Collapse periodic snapshots into entities and into runs of unchanged state."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from platbook.functions.dates import quarter_from_number, quarter_number
from platbook.functions.logic import all_of, any_of, bit_mask
from platbook.operators.ranking import first_per_group
from platbook.operators.skew import HotKeys, null_safe_skew_join
from platbook.settings import ROWS_PER_SORT_TASK
from platbook.sources.frames import quoted, union_all
from platbook.sources.scratch import materialize, materialize_with_count

START, END = "start_date", "end_date"
_DAYS_PER_QUARTER = 91
_LOSSLESS_STRING_TYPES = (StringType(), IntegerType(), LongType())


@dataclass(frozen=True)
class HistorySpec:
    """The columns of a history table: entity keys, state tracked for changes, and untracked carried columns."""

    keys: Sequence[str]
    state: Sequence[str]
    carried: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.keys, START, END, *self.state, *self.carried]


def _date_range_aggs() -> list[Column]:
    return [F.min(START).alias(START), F.max(END).alias(END)]


def collapse_entities(
    df: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    latest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with its overall date range and the minimum of each field.

    Each `latest` column takes its maximum among the rows with the latest end date. The result has the same
    shape as the input, so it can be collapsed again together with newer rows.
    """
    # min() on strings requires a sort. Deduplicate with a hash aggregation first so only distinct values are sorted.
    variants = df.groupBy(*keys, *fields, *latest).agg(*_date_range_aggs())
    return variants.groupBy(*keys).agg(
        *_date_range_aggs(),
        *(F.min(name).alias(name) for name in fields),
        *(F.max(F.struct(END, name))[name].alias(name) for name in latest),
    )


def _pack_structs(df: DataFrame, spec: HistorySpec, *extra_cols: str) -> DataFrame:
    """Pack the state and carried columns into two structs, which Spark copies and compares as raw bytes."""
    # A struct cannot be empty, so use the keys as a placeholder when there are no carried columns.
    groups = {"_state": spec.state, "_carried": spec.carried or spec.keys}
    structs = [
        f"struct({', '.join(map(quoted, columns))}) AS {name}"
        for name, columns in groups.items()
    ]
    return df.selectExpr(*map(quoted, [*spec.keys, START, END, *extra_cols]), *structs)


def _min_carried_columns(spec: HistorySpec) -> Column:
    fields = map(quoted, spec.carried or spec.keys)
    return F.expr(
        f"struct({', '.join(f'min(_carried.{name}) AS {name}' for name in fields)})"
    ).alias("_carried")


def collapse_runs(
    df: DataFrame, spec: HistorySpec, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Collapse each key's consecutive rows with equal state into one run, ordering by start date and state.

    Comparisons are null-safe. Missing periods don't end a run, and conflicting rows within a period produce
    overlapping runs. Each carried column takes its minimum over the run. Non-skewed keys are shuffled once.
    """
    return _collapse_packed(_pack_structs(df, spec), spec, hot_keys)


def _collapse_packed(
    df: DataFrame, spec: HistorySpec, hot_keys: HotKeys | None
) -> DataFrame:
    hot_keys = hot_keys or HotKeys.of(df, spec.keys)
    regular_df, hot_df = hot_keys.split(df)
    if hot_df is None:
        runs = _build_runs_with_window(regular_df, spec, hot_keys)
    else:
        boundary_df, interior_df = _split_boundary_and_interior_states(hot_df, spec)
        runs = _build_runs_with_window(
            regular_df.unionByName(boundary_df), spec, hot_keys
        ).unionByName(interior_df)
    carried_cols = ["_carried.*"] if spec.carried else []
    return runs.select(*spec.keys, START, END, "_state.*", *carried_cols)


def _repartition_by_key(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Size sort partitions by row count. Spark uses shuffle bytes, which greatly understate the size of snapshots."""
    spark = df.sparkSession
    num_tasks = ceil(hot_keys.ordinary_rows / ROWS_PER_SORT_TASK.of(spark))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores * ceil(num_tasks / num_cores), *hot_keys.keys)
        if num_tasks > 1
        else df
    )


def _serialize_carried_columns(df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Serialize the carried columns to `_json`. In a struct, even one character takes 16 bytes to shuffle and sort.

    JSON turns invalid UTF-8 into replacement characters, so rows containing any also keep their original struct.
    """
    string_values = F.array(
        *(F.col("_carried")[name].cast("string") for name in spec.carried)
    )
    fallback_struct = F.when(
        F.col("_json").contains("\N{REPLACEMENT CHARACTER}"), F.col("_carried")
    )
    return df.withColumn("_json", F.to_json(string_values)).withColumn(
        "_carried", fallback_struct
    )


def _deserialize_carried_columns(df: DataFrame) -> DataFrame:
    string_values = F.from_json(
        "_json", "array<string>", {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}
    )
    fields = enumerate(df.schema["_carried"].dataType)
    parsed = F.struct(
        *(
            F.col("_texts")[index].cast(field.dataType).alias(field.name)
            for index, field in fields
        )
    )
    return df.withColumn("_texts", string_values).withColumn(
        "_carried", F.coalesce("_carried", parsed)
    )


def _build_runs_with_window(
    df: DataFrame, spec: HistorySpec, hot_keys: HotKeys
) -> DataFrame:
    use_json = spec.carried and all(
        field.dataType in _LOSSLESS_STRING_TYPES
        for field in df.schema["_carried"].dataType
    )
    df = _repartition_by_key(
        _serialize_carried_columns(df, spec) if use_json else df, hot_keys
    )
    window = Window.partitionBy(*spec.keys).orderBy(START, "_state")
    flagged = df.withColumn(
        "_changed", ~F.col("_state").eqNullSafe(F.lag("_state").over(window))
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = flagged.withColumn(
        "_run", F.sum(F.col("_changed").cast("int")).over(cumulative_window)
    )
    run_keys = [*spec.keys, "_run", "_state"]
    if use_json:
        variants = _deserialize_carried_columns(
            numbered.groupBy(*run_keys, "_json", "_carried").agg(*_date_range_aggs())
        )
    else:
        variants = numbered.groupBy(*run_keys, "_carried").agg(*_date_range_aggs())
    return (
        variants.groupBy(*run_keys)
        .agg(*_date_range_aggs(), _min_carried_columns(spec))
        .drop("_run")
    )


def _split_boundary_and_interior_states(
    df: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame]:
    """Split hot keys into boundary states (at most two per period), which need a window, and interior states.

    Only a period's minimum state can continue an earlier run, and only its maximum can extend into a later period.
    Every interior state is a complete run by itself, so those never need to be shuffled to a single task.
    """
    period_keys = [*spec.keys, START]
    # min() on strings requires a sort. Deduplicate with a hash aggregation first to reduce its input.
    variants = df.groupBy(*period_keys, "_state", "_carried").agg(F.max(END).alias(END))
    states = variants.groupBy(*period_keys, "_state").agg(
        F.max(END).alias(END), _min_carried_columns(spec)
    )
    payload = F.struct("_state", END, "_carried")
    extremes = states.groupBy(*period_keys).agg(
        F.array(F.min(payload), F.max(payload)).alias("_ends")
    )
    boundary_df = extremes.select(*period_keys, F.inline(F.array_distinct("_ends")))
    # Joining on all columns lets both results reuse the shuffles above.
    return boundary_df, null_safe_skew_join(
        states, boundary_df, states.columns, "left_anti"
    )


def update_runs(
    runs: DataFrame,
    incoming_df: DataFrame,
    historical_df: DataFrame,
    spec: HistorySpec,
    replaced_periods: Sequence[date] = (),
    whole_periods: int = 0,
) -> DataFrame:
    """Incrementally update stored `runs` with `incoming_df`, whose rows supersede the `replaced_periods`.

    A stored run is used in place of its source rows. It is reopened only if it covers a replaced period, or
    one in which its key receives a different state. Only the source rows of those runs come from `historical_df`,
    which is scanned just for their date range, or not at all if there are none. Unaffected keys bypass the window.
    If the input holds a number of `whole_periods`, hot keys are estimated from it, saving a scan of the history.
    """
    keys, state = spec.keys, F.struct(*spec.state)

    def covers(day: Column) -> Column:
        return day.between(F.col(START), F.col(END))

    unique_state = F.when(F.min(state) == F.max(state), F.min(state)).alias("state")
    updates = incoming_df.groupBy(*keys, START).agg(unique_state)
    updates = updates.groupBy(*keys).agg(
        F.collect_list(F.struct(START, "state")).alias("_news")
    )
    has_conflict = F.exists(
        "_news",
        lambda update: covers(update[START]) & ~update["state"].eqNullSafe(state),
    )
    is_reopened = any_of(covers(F.lit(day)) for day in replaced_periods) | has_conflict
    status = (
        F.when(is_reopened, "reopened")
        .when(F.isnotnull("_news"), "continued")
        .otherwise("quiet")
        .alias("_fate")
    )
    classified = materialize(
        null_safe_skew_join(runs, updates, keys).select(*spec.columns, status),
        partition_by=["_fate"],
    )
    reopened, continued, unchanged = (
        classified.where(F.col("_fate") == name).drop("_fate")
        for name in ("reopened", "continued", "quiet")
    )

    parts = [_pack_structs(continued, spec), _pack_structs(incoming_df, spec)]
    hot_keys = None
    date_ranges = reopened.groupBy(*keys).agg(
        F.min(START).alias("_from"), F.max(END).alias("_until")
    )
    date_ranges, reopened_key_count = materialize_with_count(date_ranges)
    if reopened_key_count:
        min_date, max_date = date_ranges.agg(F.min("_from"), F.max("_until")).first()
        history = _pack_structs(
            historical_df.where(F.col(START).between(min_date, max_date)), spec
        )
        reopened_history = null_safe_skew_join(history, date_ranges, keys, "inner")
        parts.append(
            reopened_history.where(
                F.col(START).between(F.col("_from"), F.col("_until"))
            ).select(*history.columns)
        )
        parts.append(
            null_safe_skew_join(
                _pack_structs(unchanged, spec), date_ranges, keys, "left_semi"
            )
        )
        unchanged = null_safe_skew_join(unchanged, date_ranges, keys, "left_anti")
        if whole_periods:
            total_periods = (
                whole_periods + (max_date - min_date).days // _DAYS_PER_QUARTER
            )
            hot_keys = HotKeys.of(
                incoming_df, keys, share=whole_periods / total_periods
            )
    return _collapse_packed(union_all(parts), spec, hot_keys).unionByName(unchanged)


def get_runs_as_of(
    runs: DataFrame, spec: HistorySpec, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each key's run on each `as_of` date. If runs overlap, pick the last by start date and state."""
    exploded = runs.withColumn(
        "as_of", F.explode(F.lit(sorted(set(as_of_dates))).cast("array<date>"))
    )
    latest_first = [F.desc(name) for name in (START, *spec.state)]
    return first_per_group(
        exploded.where(F.col("as_of").between(F.col(START), F.col(END))),
        [*spec.keys, "as_of"],
        latest_first,
    )


def build_change_log(df: DataFrame, spec: HistorySpec, edited: str) -> DataFrame:
    """Return one row per key, period and state column that changed since the key's previous period.

    Rows are deduplicated per key and period, keeping the latest `edited` and breaking ties by the smallest state.
    """
    deduplicated = first_per_group(
        _pack_structs(df, spec, edited), [*spec.keys, START], [F.desc(edited), "_state"]
    )
    window = Window.partitionBy(*spec.keys).orderBy(START)
    with_previous = deduplicated.withColumns(
        {
            "previous_start_date": F.lag(START).over(window),
            "_before": F.lag("_state").over(window),
        }
    )
    before, after = F.col("_before"), F.col("_state")
    differences = [
        F.struct(
            F.lit(name).alias("column_name"),
            before[name].cast("string").alias("old_value"),
            after[name].cast("string").alias("new_value"),
        )
        for name in spec.state
    ]
    return (
        with_previous.where(before != after)
        .select(
            *spec.keys, START, "previous_start_date", F.inline(F.array(*differences))
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def get_loaded_periods(df: DataFrame) -> DataFrame:
    """Return the distinct start dates, each with its `position` in date order and the previous and next dates.

    There is at most one row per calendar day, so the result is marked for broadcast.
    """
    series = (
        df.select(START)
        .distinct()
        .agg(F.sort_array(F.collect_list(START)).alias("series"))
    )
    return F.broadcast(
        series.select("series", F.posexplode("series").alias("position", START)).select(
            START,
            "position",
            F.get("series", F.col("position") - 1).alias("previous_start_date"),
            F.get("series", F.col("position") + 1).alias("next_start_date"),
        )
    )


def compute_quarterly_presence(
    df: DataFrame,
    keys: Sequence[str],
    details: DataFrame | None = None,
    **flags: Column,
) -> DataFrame:
    """Return one row per non-null key and calendar quarter it appears in. Each flag is true if any row meets it.

    Quarters are packed into 64-bit masks, so the input rows are shuffled only once and the result is still
    partitioned by key, ready for a window.

    To join a table on these keys, pass it as `details`. It is sort-merge joined before the masks are exploded,
    because Spark estimates the exploded rows' size from their compressed files and would broadcast them.
    """
    quarter = F.col("_quarter")
    bit = bit_mask(quarter)
    masks = [
        F.bit_or(F.when(flag, bit).otherwise(0)).alias(name)
        for name, flag in flags.items()
    ]
    packed = (
        df.where(all_of(map(F.isnotnull, keys)))
        .withColumn("_quarter", quarter_number(START))
        .groupBy(*keys, (quarter - F.pmod(quarter, 64)).alias("_first"))
        .agg(F.bit_or(bit).alias("_present"), *masks)
    )
    if details is None:
        packed = packed.repartition(*keys)
        detail_cols = []
    else:
        packed = packed.join(details.hint("merge"), list(keys))
        detail_cols = details.drop(*keys).columns
    return (
        packed.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.bit_get("_present", "_bit") == 1)
        .select(
            *keys,
            quarter_from_number(F.col("_first") + F.col("_bit")).alias(START),
            *((F.bit_get(name, "_bit") == 1).alias(name) for name in flags),
            *detail_cols,
        )
    )


def find_presence_gaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find gaps where a non-null key was missing from loaded quarters and later reappeared."""
    presence = compute_quarterly_presence(df, keys).join(get_loaded_periods(df), START)
    window = Window.partitionBy(*keys).orderBy(START)
    return presence.select(
        *keys,
        F.lag(START).over(window).alias("last_seen"),
        F.col(START).alias("seen_again"),
        (F.col("position") - F.lag("position").over(window) - 1)
        .cast("long")
        .alias("missed_quarters"),
    ).where(F.col("missed_quarters") > 0)
