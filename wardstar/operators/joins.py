"""Join and union helpers that handle skewed keys and unknown table sizes."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, lit, octet_length

from wardstar.storage.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
MAX_IN_LIST_VALUES = 1000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was aggregated by the join key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise it can split a skewed
    key across tasks, but only when both sides come directly from a shuffle, which an aggregate on
    the join key does not. Wrapping the lookup keys in an identity expression forces that shuffle.
    """
    rekeyed = lookup_df.withColumns({key: greatest(key, key) for key in on})
    return df.join(rekeyed, list(on), how)


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_col: str,
    max_values: int = MAX_IN_LIST_VALUES,
) -> DataFrame:
    """Keep the rows whose ``key_col`` value appears in the same column of ``keys_df``.

    Up to ``max_values`` values become an IN predicate, which is pushed down to the file scan so it
    can skip row groups. Larger sets use a semi join.
    """
    values = [row[0] for row in keys_df.select(key_col).take(max_values + 1)]
    if len(values) <= max_values:
        return df.filter(col(key_col).isin(values))
    return lookup_join(df, keys_df.select(key_col), [key_col], "left_semi").select(
        *df.columns
    )


def broadcaster(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> Callable[[DataFrame], DataFrame]:
    """Choose a broadcast hint once, for a loop that joins to tables no larger than ``df``.

    Returns ``F.broadcast`` if the estimated size of ``df`` is at most ``max_bytes``. Otherwise
    returns the identity function, and the tables are shuffle-joined as usual.
    """
    variable_width_bytes = [
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    row_bytes = sum(variable_width_bytes, lit(8 * (len(df.columns) + 1)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast if total_bytes <= max_bytes else lambda table: table


def hint_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it fits in ``max_bytes``."""
    return broadcaster(df, max_bytes)(df)


def materialize_and_broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize a derived DataFrame and apply :func:`hint_if_small`.

    Without the hint, Spark detects that it is small only after shuffling the other side of the
    join.
    """
    return hint_if_small(materialize(df), max_bytes)


def hash_repartition(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition across all shuffle partitions before a step that is costly per input row.

    The explicit partition count stops Spark from coalescing partitions based on their input size.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)
