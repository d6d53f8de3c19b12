"""Link records from two sources on exact match keys, keeping the unmatched records from both."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.logic import all_of
from platbook.operators.ranking import first_per_group
from platbook.operators.skew import skew_join


@dataclass(frozen=True)
class MatchRule:
    """Records match if all `on` columns are equal and no `required` column is empty."""

    on: Sequence[str]
    required: Sequence[str] = ()

    def is_complete(self) -> Column:
        return all_of(F.col(name) != "" for name in self.required)


@dataclass(frozen=True)
class Side:
    """One side of a linkage: its rows, its record id column, and the output prefix for its other columns."""

    rows: DataFrame
    id: str
    prefix: str

    @property
    def fields(self) -> list[str]:
        return [name for name in self.rows.columns if name != self.id]

    def labelled(self) -> list[Column]:
        return [
            F.col(self.id),
            *(F.col(name).alias(self.prefix + name) for name in self.fields),
        ]


def deduplicate_by_match_key(
    df: DataFrame, rule: MatchRule, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row for each complete match key. Deduplicating before a join prevents fan-out."""
    return first_per_group(df.where(rule.is_complete()), rule.on, order_by)


def link_records(left: Side, right: Side, rule: MatchRule) -> DataFrame:
    """Return each left record with its match, if any, plus every right row whose id was not matched.

    Multiple matches are resolved by smallest id, then smallest field values. Left records may share a match.
    match_score is 1 for matched rows and null for unmatched ones.
    """
    deduplicated_right = deduplicate_by_match_key(
        right.rows, rule, [right.id, *right.fields]
    ).select(*rule.on, *right.labelled())
    joined = skew_join(
        left.rows.select(*rule.on, *left.labelled()), deduplicated_right, rule.on
    ).drop(*rule.on)
    matched_ids = joined.select(right.id).distinct()
    unmatched_right = skew_join(
        right.rows, matched_ids, [right.id], "left_anti"
    ).select(*right.labelled())
    scored = joined.withColumn("match_score", F.when(F.isnotnull(right.id), 1.0))
    return scored.unionByName(unmatched_right, allowMissingColumns=True)
