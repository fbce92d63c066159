"""Patient attribute history as a type 2 slowly changing dimension (SCD2)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wardstar.operators.scans import (
    RANGE_BLOCK,
    with_running_aggregates,
    with_range_blocks,
)
from wardstar.star.dimensions import STAY_ATTRIBUTES
from wardstar.storage.scratch import materialize


def build_attribute_history(
    admissions: DataFrame, attributes: Sequence[str] = STAY_ATTRIBUTES
) -> DataFrame:
    """Collapse each patient's consecutive stays with identical attributes into one version.

    A version is valid from its first admission until the next version starts. Stays with a null
    admission time can't be ordered and are excluded.
    """
    key = ["subject_id"]
    order_cols = ["admittime", "hadm_id"]
    stays = admissions.filter("admittime IS NOT NULL").select(
        *key, *order_cols, struct(*attributes).alias("values")
    )
    stays = with_range_blocks(stays, [*key, *order_cols])
    lag_aggs = {"before": (F.max, struct(*order_cols, "values"))}
    changes = materialize(
        with_running_aggregates(
            stays, key, order_cols, RANGE_BLOCK, lag_aggs, inclusive=False
        )
        .withColumn(
            "changed", (~col("values").eqNullSafe(col("before.values"))).cast("int")
        )
        .drop("before")
    )
    versions = (
        with_running_aggregates(
            changes, key, order_cols, RANGE_BLOCK, {"number": (F.sum, "changed")}
        )
        .groupBy(*key, col("number").cast("int").alias("version_number"), "values")
        .agg(F.min("admittime").alias("valid_from"), count("*").alias("stays"))
    )
    versions = materialize(versions)
    end_times = versions.select(
        *key,
        (col("version_number") - 1).alias("version_number"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*key, "version_number"], "left").select(
        *key, "version_number", "values.*", "valid_from", "valid_to", "stays"
    )
