"""Date dimension checks: source column coverage and timestamp collisions caused by rebasing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode

from wardstar.config import Rebasing
from wardstar.functions import times
from wardstar.functions.numbers import or_zero
from wardstar.operators.counts import create_literal_df
from wardstar.operators.joins import union_all
from wardstar.operators.time_sets import distinct_times


def time_column_coverage(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each time column's range and its non-null, distinct and column-exclusive counts."""
    column_metadata, timestamp_dfs = [], []
    for table, names in columns.items():
        timestamps = array(*(times.as_timestamp_ntz(name) for name in names))
        timestamp_dfs.append(
            tables[table]
            .select(posexplode(timestamps).alias("position", "time"))
            .select(
                (col("position") + len(column_metadata)).alias("column_number"), "time"
            )
        )
        for name in names:
            column_metadata.append(
                {
                    "column_number": len(column_metadata),
                    "table_name": table,
                    "column_name": name,
                }
            )

    # Aggregation leaves at most one row per timestamp and column, so window partitions are tiny.
    coverage_df = (
        union_all(timestamp_dfs)
        .filter("time IS NOT NULL")
        .groupBy("time", "column_number")
        .count()
        .withColumn("columns_with_it", count("*").over(Window.partitionBy("time")))
        .groupBy("column_number")
        .agg(
            F.sum("count").alias("filled_rows"),
            count("*").alias("distinct_times"),
            count_if(col("columns_with_it") == 1).alias("exclusive_times"),
            F.min("time").alias("earliest"),
            F.max("time").alias("latest"),
        )
    )
    count_cols = ("filled_rows", "distinct_times", "exclusive_times")
    return (
        create_literal_df(coverage_df.sparkSession, column_metadata)
        .join(coverage_df, "column_number", "left")
        .withColumns({name: or_zero(name) for name in count_cols})
        .drop("column_number")
    )


def rebase_collisions(df: DataFrame, rebasing: Rebasing = Rebasing()) -> DataFrame:
    """Find rebased timestamps that multiple distinct ``full_date`` values map to."""
    return (
        distinct_times(df, "full_date")
        .groupBy(times.rebase("full_date", rebasing).alias("taarich_amiti"))
        .agg(
            count("*").alias("source_times"),
            count_if(times.is_leap_day("full_date")).alias("leap_day_times"),
            F.min("full_date").alias("first_source"),
            F.max("full_date").alias("last_source"),
        )
        .filter("source_times > 1")
    )
