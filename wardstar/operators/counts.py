"""Helpers for row counts, distinct ID counts and the small DataFrames that report them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from wardstar.operators.joins import lookup_join, union_all


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from literals. Unlike ``createDataFrame``, starts no Python worker."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return each table's name and row count (0 if empty), computed in a single job."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts = create_literal_df(
        spark, [{name_col: name, count_col: 0} for name in tables]
    )
    unit_counts = [
        table.select(lit(name).alias(name_col), lit(1).alias(count_col))
        for name, table in tables.items()
    ]
    grouped = union_all([zero_counts, *unit_counts]).groupBy(name_col)
    return grouped.agg(F.sum(count_col).alias(count_col))


def with_repeated_id(df: DataFrame, id_col: str, within: Sequence[str]) -> DataFrame:
    """Add ``repeated_id``: the row's ID if it is duplicated within its group, otherwise null.

    A distinct count then only shuffles the rare duplicate IDs and uses a plain count for the rest.
    """
    keys = [*within, id_col]
    duplicates = df.groupBy(*keys).count().filter("count > 1")
    return lookup_join(
        df, duplicates.select(*keys, col(id_col).alias("repeated_id")), keys
    )
