"""Validates rows against table constraints. Invalid rows are flagged, never truncated."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    length,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import DecimalType

from wardstar.operators.joins import lookup_join
from wardstar.operators.time_sets import missing_keys
from wardstar.star.model import DATES, LOAD_TIME, Field, Table

REASONS_COLUMN = "reasons"
DUPLICATE_KEY = "repeated_key"


class ConstraintViolation(Exception):
    """Raised when rows fail strict validation. ``counts`` holds the invalid row count per table."""

    def __init__(self, counts: Mapping[str, int]):
        self.counts = dict(counts)
        summary = ", ".join(
            f"{count} in {table}" for table, count in counts.items() if count
        )
        super().__init__(f"rows break a constraint: {summary}")


def is_outside_domain(field: Field, value: Column) -> Column | None:
    """Return a predicate for values too long or out of range, or None if the field has no limit."""
    if field.max_length is not None:
        return length(value) > field.max_length
    if field.bounds is not None:
        return ~value.between(*field.bounds)
    if isinstance(field.type, DecimalType):
        return F.abs(value) >= 10 ** (field.type.precision - field.type.scale)
    return None


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate key values with their ``count``."""
    return df.groupBy(*key_columns).count().filter("count > 1")


def find_orphan_keys(
    df: DataFrame, table: Table, parent: Table, parent_df: DataFrame
) -> DataFrame:
    """Return the key values missing from ``parent``, across all foreign keys that reference it."""
    fk_columns = [
        field.name for field in table.foreign_keys if field.references is parent
    ]
    fk_values = df.select(explode(array(*fk_columns)).alias(parent.primary_key))
    if parent is DATES:
        return missing_keys(fk_values, parent_df, parent.primary_key)
    return (
        fk_values.dropna().distinct().join(parent_df, parent.primary_key, "left_anti")
    )


def require_primary_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> None:
    """Raise :class:`ConstraintViolation` unless the key is unique and contains no nulls."""
    has_null_key = _any_of([col(column).isNull() for column in key_columns])
    invalid_keys = (
        df.groupBy(*key_columns).count().filter((col("count") > 1) | has_null_key)
    )
    if not invalid_keys.isEmpty():
        raise ConstraintViolation(
            {table_name: invalid_keys.agg(F.sum("count")).first()[0]}
        )


def _any_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _row_violation_conditions(df: DataFrame, table: Table) -> dict[str, list[Column]]:
    """Return the violation conditions for single-table constraints, grouped by reason."""
    violations = defaultdict(list)
    input_columns = set(df.columns)
    for field in table.fields:
        if field.name not in input_columns and not field.required:
            continue
        value = col(field.name)
        if field.required:
            violations[field.reason].append(value.isNull())
        if (outside_domain := is_outside_domain(field, value)) is not None:
            violations[field.reason].append(outside_domain)
    if table.precedence:
        min_precedence = F.min(table.precedence).over(
            Window.partitionBy(table.primary_key)
        )
        violations[DUPLICATE_KEY].append(col(table.precedence) > min_precedence)
    return violations


def _parent_keys(field: Field, parents: Mapping[Table, DataFrame]) -> DataFrame:
    return parents[field.references].select(
        col(field.references.primary_key).alias(field.name)
    )


def flag_violations(
    df: DataFrame,
    table: Table,
    parents: Mapping[Table, DataFrame] | None = None,
    duplicate_keys: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reasons`` column of sorted, comma-separated violations, null for valid rows.

    Foreign keys are checked only against the tables in ``parents``. ``duplicate_keys`` holds the
    primary key values already known to be duplicated.
    """
    parents = parents or {}
    input_columns = df.columns
    violations = _row_violation_conditions(df, table)
    for field in table.foreign_keys:
        if field.references in parents and field.name in input_columns:
            match_flag = f"_found_{field.name}"
            parent_keys = _parent_keys(field, parents).withColumn(match_flag, lit(True))
            df = lookup_join(df, parent_keys, [field.name])
            violations[field.reason].append(
                col(field.name).isNotNull() & col(match_flag).isNull()
            )
    if duplicate_keys is not None:
        duplicate_flags = duplicate_keys.select(
            table.primary_key, lit(True).alias("_repeated")
        )
        df = lookup_join(df, duplicate_flags, [table.primary_key])
        violations[DUPLICATE_KEY].append(col("_repeated"))

    reasons = [
        when(_any_of(violations[reason]), reason) for reason in sorted(violations)
    ]
    flagged_df = df.select(
        *input_columns, concat_ws(",", *reasons).alias(REASONS_COLUMN)
    )
    return flagged_df.withColumn(REASONS_COLUMN, nullif(REASONS_COLUMN, lit("")))


def filter_valid_rows(
    df: DataFrame,
    table: Table,
    loaded_at: datetime,
    parents: Mapping[Table, DataFrame] | None = None,
) -> DataFrame:
    """Return the rows that would pass :func:`flag_violations`, conformed to the table schema.

    Use this when the reasons aren't needed: it applies the same checks as filters and semi-joins,
    which can be pushed down to the scans.
    """
    parents = parents or {}
    # Use one filter per constraint. With a single predicate over many columns, optimizer cost
    # doubles for each column that is later cast or renamed.
    conditions = (
        cond
        for group in _row_violation_conditions(df, table).values()
        for cond in group
    )
    flags = {f"_broken_{index}": cond for index, cond in enumerate(conditions)}
    df = df.withColumns(flags).filter(
        " AND ".join(f"{flag} IS NOT TRUE" for flag in flags)
    )
    for field in table.foreign_keys:
        if field.references in parents and field.name in df.columns:
            matched_df = lookup_join(
                df, _parent_keys(field, parents), [field.name], "left_semi"
            )
            has_null_key = col(field.name).isNull()
            df = (
                matched_df
                if field.required
                else matched_df.unionByName(df.filter(has_null_key))
            )
    return df.select(*declared_columns(df, table, loaded_at))


def declared_columns(
    df: DataFrame, table: Table, loaded_at: datetime
) -> list[Column | str]:
    """Return a projection matching the table schema, with defaults for missing columns."""
    input_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: Field) -> Column | str:
        if input_types.get(field.name) == field.type:
            return field.name
        default = loaded_at if field.name == LOAD_TIME else None
        value = col(field.name) if field.name in input_types else lit(default)
        return value.try_cast(field.type).alias(field.name)

    return [conform_column(field) for field in table.fields]
