"""Bitmask set operations on timestamps and second-based keys that minimize shuffle size.

A task's timestamps span a century and rarely repeat, so a plain ``distinct`` or join shuffles
nearly all of them. However, clinical timestamps mostly have minute precision. Timestamps with the
same hour and seconds component share a *bitmask* with one bit per minute, so a century of whole
minutes needs under a million masks regardless of row count. Other integers just need more masks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
)

from wardstar.functions import as_column
from wardstar.functions.numbers import or_zero
from wardstar.functions.times import HOUR, MINUTE, from_seconds, to_seconds
from wardstar.operators.joins import hint_if_small
from wardstar.storage.scratch import store


def minute_of(seconds_col: Column | str) -> Column:
    return (pmod(seconds_col, lit(HOUR)) / MINUTE).cast("int")


def minute_bit(seconds_col: Column | str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), minute_of(seconds_col))


def hour_key(seconds_col: Column | str) -> Column:
    """Return the bitmask's grouping key: the input with its minute component set to zero."""
    return as_column(seconds_col) - minute_of(seconds_col) * MINUTE


def build_minute_masks(df: DataFrame, seconds_col: Column | str) -> DataFrame:
    """Aggregate by ``hour`` key into a ``minutes`` bitmask and a ``rows`` count."""
    return (
        df.select(as_column(seconds_col).alias("second"))
        .groupBy(hour_key("second").alias("hour"))
        .agg(bit_or(minute_bit("second")).alias("minutes"), count("*").alias("rows"))
    )


def explode_minutes(masks_df: DataFrame) -> DataFrame:
    """Explode each bitmask into one row per set bit, with its ``minute`` and decoded ``second``."""
    return (
        masks_df.withColumn("minute", explode(sequence(lit(0), lit(59))))
        .filter(getbit("minutes", "minute") == 1)
        .withColumn("second", col("hour") + col("minute") * MINUTE)
    )


def distinct_times(df: DataFrame, time_col: str) -> DataFrame:
    """Return the distinct non-null values of a whole-second timestamp column."""
    seconds_df = explode_minutes(build_minute_masks(df, to_seconds(time_col)))
    return seconds_df.select(from_seconds("second").alias(time_col))


def masks_with_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the bitmasks that contain a duplicate key."""
    return build_minute_masks(df, key).filter(col("rows") > bit_count("minutes"))


def missing_keys(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``df`` that are missing from ``other_df``."""
    other_masks_df = build_minute_masks(other_df, key).select(
        "hour", col("minutes").alias("present")
    )
    missing_bits = col("minutes").bitwiseAND(bitwise_not(or_zero("present")))
    masks_df = (
        build_minute_masks(df, key)
        .join(other_masks_df, "hour", "left")
        .withColumn("minutes", missing_bits)
    )
    return explode_minutes(masks_df.filter("minutes != 0")).select(
        col("second").alias(key)
    )


def filter_by_key_membership(
    df: DataFrame, other_df: DataFrame, key: str, *, shared: bool
) -> DataFrame:
    """Semi-join ``df`` to ``other_df`` on ``key`` if ``shared`` is true, otherwise anti-join.

    ``df`` is not shuffled as long as the bitmasks of ``other_df`` are small enough to broadcast.
    """
    masks_df = (
        build_minute_masks(other_df, key)
        .select("hour", "minutes")
        .toDF("_hour", "_minutes")
    )
    joined_df = df.join(
        hint_if_small(store(masks_df)), hour_key(key) == col("_hour"), "left"
    )
    has_match = getbit("_minutes", minute_of(key)).eqNullSafe(1)
    return joined_df.filter(has_match if shared else ~has_match).select(*df.columns)
