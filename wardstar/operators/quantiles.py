"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from wardstar.operators.joins import lookup_join
from wardstar.operators.scans import (
    RANGE_BLOCK,
    with_running_aggregates,
    with_range_blocks,
)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    midpoint: bool = False,
) -> DataFrame:
    """Compute exact percentiles of ``value_col`` per key using the nearest-rank method.

    With ``midpoint``, a percentile that falls exactly between two values returns their mean, as a
    median does. Null values are ignored, and a null key forms its own group.

    Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This
    function computes a distributed cumulative sum of the value counts instead.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    value_counts = with_range_blocks(value_counts, [*keys, value_col])
    totals = value_counts.groupBy(*keys).agg(F.sum("count").alias("_total"))
    cumulative_counts = with_running_aggregates(
        value_counts, keys, [value_col], RANGE_BLOCK, {"_seen": (F.sum, "count")}
    )

    def build_quantile_expr(percentile: int) -> Column:
        rank_offset = col("_seen") * 100 - col("_total") * percentile
        lower = F.min(when(rank_offset >= 0, col(value_col)))
        if not midpoint:
            return lower
        return (
            lower + coalesce(F.min(when(rank_offset > 0, col(value_col))), lower)
        ) / 2

    return (
        _null_safe_left_join(cumulative_counts, totals, keys)
        .groupBy(*keys)
        .agg(
            *(
                build_quantile_expr(percentile).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )


def with_exact_quantiles(
    summary: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    midpoint: bool = False,
) -> DataFrame:
    """Join the :func:`exact_quantiles` of ``df`` to a summary grouped by the same keys."""
    quantiles = exact_quantiles(df, keys, value_col, percentiles, midpoint=midpoint)
    return _null_safe_left_join(summary, quantiles, keys)


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on a struct of the keys, so that null keys match each other."""
    join_key = struct(*keys)
    keyed_right = right.withColumn("_group", join_key).drop(*keys)
    return lookup_join(
        left.withColumn("_group", join_key), keyed_right, ["_group"]
    ).drop("_group")
