"""Distributed running aggregates that avoid processing all rows of a key in one task.

A standard window sorts all rows of a key in one partition. These operators split the sort order
into blocks and scan each independently, starting from a carry-in row that aggregates the key's
preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, lit, spark_partition_id

from wardstar.functions import as_column
from wardstar.operators.joins import union_all
from wardstar.storage.scratch import materialize

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
Measure = tuple[Callable[[str], Column], Column | str]

RANGE_BLOCK = "_range"


def measure_inputs(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        as_column(input_col).alias(name) for name, (_, input_col) in measures.items()
    ]


def measure_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in measures.items()]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_col: Column | str,
    measures: Mapping[str, Measure],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Add each measure's running aggregate per key, including the current row if ``inclusive``.

    ``block_col`` must be non-decreasing in ``order_by`` order. For rows that are unique per key and
    second, a time slot works: its width bounds the block size and the time range bounds the number
    of blocks. For any other ordering, see :func:`with_range_blocks`.
    """
    inputs = df.select(
        "*", as_column(block_col).alias("_block"), *measure_inputs(measures)
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        inputs.groupBy(*keys, "_block")
        .agg(*measure_aggregates(measures))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_blocks_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .withColumn("_carried", lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        union_all([inputs, carry_in_rows])
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition into blocks of roughly equal size and add the block ID as ``RANGE_BLOCK``.

    The partition boundaries are sampled, so the result is checkpointed to keep them consistent
    across readers and task retries.
    """
    partitioned = df.repartitionByRange(*order_by)
    return materialize(partitioned.withColumn(RANGE_BLOCK, spark_partition_id()))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each key's rows from 1, like ``row_number`` but distributed across tasks."""
    partitioned = with_range_blocks(df, [*keys, *order_by])
    return with_running_aggregates(
        partitioned, keys, order_by, RANGE_BLOCK, {output_col: (F.sum, lit(1))}
    ).drop(RANGE_BLOCK)
