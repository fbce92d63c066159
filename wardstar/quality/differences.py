"""Diff the data in two star schemas, from different warehouse editions or load parameters."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    greatest,
    lit,
    when,
)

from wardstar.functions import times
from wardstar.functions.numbers import or_zero
from wardstar.operators.joins import hint_if_small, union_all
from wardstar.operators.time_sets import (
    explode_minutes,
    hour_key,
    minute_bit,
    minute_of,
)
from wardstar.session import map_concurrently
from wardstar.star.builder import Star
from wardstar.star.dimensions import DATE_TIME_COLUMNS
from wardstar.star.facts import get_referenced_dates, with_careunit, with_date_roles
from wardstar.star.model import (
    AUDIT_TIME,
    DATES,
    FACTS,
    LOAD_TIME,
    PROVIDERS,
    TABLES,
    Table,
)
from wardstar.storage.scratch import store

# Business keys for tables where they differ from the primary key.
BUSINESS_KEYS = {DATES: "full_date", PROVIDERS: "careunit", FACTS: "ENCOUNTER_NUM"}
_SURROGATE_KEYS = ("date_id", "provider_cd", "PROVIDER_ID", "START_DATE", "END_DATE")

# Columns holding a row's occurrence count in the old and new tables.
_SIDES = ("_old", "_new")
# Number of fact rows each task holds in memory while matching the two sides.
_ROWS_PER_TASK = 500_000


def row_differences(
    before: DataFrame, after: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count rows before, after, removed and added, including duplicates, optionally by group."""
    return _summarize_differences(
        _count_rows_by_side(_union_sides(before, after)), *group_cols
    )


def _union_sides(before: DataFrame, after: DataFrame) -> DataFrame:
    return union_all(
        [before.withColumn("_old", lit(1)), after.withColumn("_new", lit(1))]
    )


def _count_rows_by_side(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count on each side."""
    totals = (or_zero(F.sum(side)).alias(side) for side in _SIDES)
    return df.groupBy(*df.drop(*_SIDES).columns).agg(*totals)


def _summarize_differences(tallies: DataFrame, *group_cols: Column | str) -> DataFrame:
    old_count, new_count = map(col, _SIDES)
    metrics = {
        "rows_before": old_count,
        "rows_after": new_count,
        "rows_removed": greatest(old_count - new_count, lit(0)),
        "rows_added": greatest(new_count - old_count, lit(0)),
    }
    totals = (or_zero(F.sum(metric)).alias(name) for name, metric in metrics.items())
    return tallies.groupBy(*group_cols).agg(*totals)


def star_differences(
    before: Star, after: Star, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Compute :func:`row_differences` for each table, ignoring load timestamps.

    Rows can be compared as stored because care unit and date keys are stable across loads.
    """

    def read_table(star: Star, table: Table) -> DataFrame:
        return (star.facts() if table is FACTS else star.dimension(table)).drop(
            LOAD_TIME
        )

    return union_all(
        row_differences(read_table(before, table), read_table(after, table)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )


def differences_by_key(
    old: Star, new: Star, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Return each business key whose rows changed, with counts of removed and added rows.

    Audit timestamps and surrogate keys are ignored. Facts are compared by the care unit and
    timestamps that their keys resolve to in their own star schema.
    """
    columns = [
        "table_name",
        "key_text",
        "old_rows",
        "new_rows",
        "lost_rows",
        "gained_rows",
    ]

    def diff_table(table: Table) -> DataFrame:
        key = BUSINESS_KEYS.get(table, table.primary_key)
        if table is FACTS:
            diff_df = _fact_differences(old, new)
        else:
            ignored_cols = [*_SURROGATE_KEYS, *_audit_time_columns(table)]
            side_dfs = [
                star.dimension(table).drop(*ignored_cols) for star in (old, new)
            ]
            diff_df = row_differences(
                *(_drop_unchanged_dates(*side_dfs) if table is DATES else side_dfs), key
            )
        diff_df = diff_df.withColumn(key, col(key).cast("string"))
        return diff_df.filter("rows_removed + rows_added > 0").select(
            lit(table.name), "*"
        )

    diff_dfs = map_concurrently(
        old.dimension(PROVIDERS).sparkSession, diff_table, tables
    )
    return union_all(diff_dfs[table].toDF(*columns) for table in tables)


def _audit_time_columns(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.type == AUDIT_TIME]


def _drop_unchanged_dates(before: DataFrame, after: DataFrame) -> list[DataFrame]:
    """Drop from both date dimensions the timestamps whose rows occur exactly once in each.

    Rows are losslessly encoded relative to their own minute, which usually makes all rows in an
    hour identical. They are then shuffled as one row with a minute bitmask per side. A bitmask
    can't identify which row is duplicated, so all its rows are kept if it contains a duplicate.
    """
    timestamp = col("full_date")
    minute = minute_of("second")
    # Comparing timestamps is much cheaper than subtracting them.
    zero_interval = expr("INTERVAL 0 SECONDS")
    relative_cols = {
        name: when(col(name) == timestamp, zero_interval).otherwise(
            col(name) - timestamp
        )
        for name in DATE_TIME_COLUMNS
    }
    relative_cols |= {
        "daka": col("daka").cast("bigint") - minute,
        "hour": hour_key("second"),
    }
    masks = (bit_or(col(side) * minute_bit("second")).alias(side) for side in _SIDES)
    old_mask, new_mask = map(or_zero, _SIDES)
    has_duplicates = col("rows") > bit_count(old_mask) + bit_count(new_mask)
    hours_df = (
        _union_sides(before, after)
        .withColumn("elapsed", times.interval_since_origin(timestamp))
        .withColumn("second", col("elapsed").cast("bigint"))
        .withColumn("fraction", col("elapsed") - col("second").cast("interval second"))
        .withColumns(relative_cols)
        .groupBy(*before.columns, "hour", "fraction")
        .agg(*masks, count("*").alias("rows"))
        .withColumn(
            "minutes",
            when(has_duplicates, old_mask.bitwiseOR(new_mask)).otherwise(
                old_mask.bitwiseXOR(new_mask)
            ),
        )
        .filter("minutes != 0")
    )
    decoded_timestamp = (times.from_seconds("second") + col("fraction")).alias(
        "unpaired"
    )
    unmatched_df = hint_if_small(
        store(explode_minutes(hours_df).select(decoded_timestamp))
    )
    return [
        df.join(unmatched_df, timestamp == col("unpaired"), "left_semi").union(
            df.filter(timestamp.isNull())
        )
        for df in (before, after)
    ]


def _surrogate_keys_match(old: Star, new: Star) -> bool:
    """Return whether both stars' dimensions map keys to the same care units and timestamps."""
    careunits_df = union_all(
        star.dimension(PROVIDERS)["provider_cd", "careunit"] for star in (old, new)
    )
    dates_df = union_all(star.dimension(DATES) for star in (old, new))
    mismatch_dfs = [
        careunits_df.distinct().groupBy("provider_cd").count().filter("count > 1"),
        dates_df.filter(~col("date_id").eqNullSafe(times.date_key("full_date"))),
    ]
    return not union_all(mismatch_dfs).count()


def _fact_differences(old: Star, new: Star) -> DataFrame:
    """Compute :func:`row_differences` for encounters whose facts may have changed.

    If surrogate keys are consistent across both stars, identical stored facts have the same care
    unit and timestamps. These are filtered out first, so only unmatched facts go through the joins.
    """
    key = BUSINESS_KEYS[FACTS]
    facts_df = _union_sides(
        *(star.facts().drop(*_audit_time_columns(FACTS)) for star in (old, new))
    )
    parallelism = facts_df.sparkSession.sparkContext.defaultParallelism
    counts_df = _count_rows_by_side(
        facts_df.repartition(
            max(math.ceil(facts_df.count() / _ROWS_PER_TASK), parallelism), key
        )
    )
    unmatched_df = store(
        counts_df.filter("_old != _new")
        if _surrogate_keys_match(old, new)
        else counts_df
    )

    def resolve_keys(side: str) -> DataFrame:
        star, other_side = (old, "_new") if side == "_old" else (new, "_old")
        side_df = unmatched_df.filter(col(side) > 0).drop(other_side)
        enriched_df = with_careunit(side_df, star.dimension(PROVIDERS))
        return with_date_roles(
            enriched_df, get_referenced_dates(side_df, star.dimension(DATES))
        ).drop(*_SURROGATE_KEYS)

    resolved_df = union_all(
        map_concurrently(facts_df.sparkSession, resolve_keys, _SIDES).values()
    )
    diff_df = _summarize_differences(
        _count_rows_by_side(resolved_df.repartition(key)), key
    ).drop("rows_before", "rows_after")
    return _count_rows_by_side(facts_df.select(key, *_SIDES)).join(diff_df, key)
