"""Validate rows against a schema before they are written.

A value is invalid if it cannot be cast losslessly to its column's type, or is null in a non-nullable
column. Columns that are not in the schema pass through unchecked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from platbook.functions.logic import any_of
from platbook.functions.parsing import parse_text
from platbook.schemas import VIOLATION


class SchemaError(ValueError):
    """Raised when data doesn't conform to the required schema."""


def require_columns(rows: DataFrame, columns: Sequence[str]) -> None:
    if missing := sorted(set(columns) - set(rows.columns)):
        raise SchemaError(f"Missing columns: {missing}")


def extract_violations(annotated: DataFrame, *id_cols: str) -> DataFrame:
    """Explode the `unfit` column of annotated rows into the format of `SchemaValidation.violations`."""
    return annotated.select(*id_cols, F.inline("unfit")).where(
        F.isnotnull("field_name")
    )


class SchemaValidation:
    """Results of validating `rows` against `schema`. Each result is a lazy plan with no shuffle."""

    def __init__(
        self,
        rows: DataFrame,
        schema: StructType,
        extra_date_formats: Sequence[str] = (),
    ):
        require_columns(rows, schema.names)
        self._rows = rows
        self._schema = schema
        self._converted: dict[str, Column] = {}
        self._unfit: dict[str, Column] = {}
        for field in schema:
            raw_value = value = F.col(field.name)
            source_type = rows.schema[field.name].dataType
            if source_type.simpleString() != field.dataType.simpleString():
                value = _cast_value(
                    raw_value, source_type, field.dataType, extra_date_formats
                )
                self._converted[field.name] = value
                self._unfit[field.name] = raw_value.isNotNull() & value.isNull()
            if not field.nullable:
                self._unfit[field.name] = value.isNull()

    def lenient(self) -> DataFrame:
        """Return all rows cast to the schema, with invalid values replaced by null."""
        return self._rows.withColumns(self._converted)

    def accepted(self) -> DataFrame:
        """Return only the valid rows, cast to the schema."""
        return self._where(~any_of(self._unfit.values())).withColumns(self._converted)

    def annotated(self) -> DataFrame:
        """Like `lenient`, plus an `unfit` column of violations (null for valid rows). See `extract_violations`."""
        violations = F.when(any_of(self._unfit.values()), self._findings())
        return self._rows.withColumns({**self._converted, "unfit": violations})

    def violations(self, *id_cols: str) -> DataFrame:
        """Return one row per invalid value, with `id_cols`, field_name, raw_value and expected_type."""
        rejected = self._where(any_of(self._unfit.values()))
        return extract_violations(
            rejected.withColumn("unfit", self._findings()), *id_cols
        )

    def strict(self) -> DataFrame:
        """Return all rows cast to the schema. The job that reads them fails on the first invalid value and reports it.

        The check is a filter, so it still runs when the offending column isn't selected.
        """
        failures = []
        for name, is_invalid in self._unfit.items():
            message = F.format_string(
                f"{name} must be {self._expected(name)}, found '%s'",
                F.col(name).cast("string"),
            )
            failures.append(
                F.when(is_invalid, F.raise_error(message).cast("boolean")).otherwise(
                    False
                )
            )
        return self._where(~any_of(failures)).withColumns(self._converted)

    def _findings(self) -> Column:
        violations = [
            F.when(
                is_invalid,
                F.struct(
                    F.lit(name), F.col(name).cast("string"), F.lit(self._expected(name))
                ),
            )
            for name, is_invalid in self._unfit.items()
        ]
        return F.array(*violations).cast(ArrayType(VIOLATION))

    def _where(self, condition: Column) -> DataFrame:
        """Filter on an exploded column to prevent predicate pushdown.

        Pushdown would duplicate the parsing expression of every column the condition references, and
        constraint inference would take time exponential in the number of those columns.
        """
        return (
            self._rows.withColumn("_kept", F.explode(F.array(condition)))
            .where("_kept")
            .drop("_kept")
        )

    def _expected(self, name: str) -> str:
        field = self._schema[name]
        return field.dataType.simpleString() + ("" if field.nullable else " not null")


def _cast_value(
    value: Column,
    source_type: DataType,
    target_type: DataType,
    extra_date_formats: Sequence[str],
) -> Column:
    if isinstance(source_type, StringType):
        return parse_text(value, target_type, extra_date_formats)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        return F.when(value.try_cast(target_type) == value, value.try_cast(target_type))
    return value.try_cast(target_type)
