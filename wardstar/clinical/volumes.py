"""Cumulative transfusion volumes and volume outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, year

from wardstar.config import Rebasing
from wardstar.functions.numbers import or_zero
from wardstar.functions.times import WEEK, rebase, time_bucket
from wardstar.operators.joins import materialize_and_broadcast_if_small, lookup_join
from wardstar.operators.quantiles import exact_quantiles
from wardstar.operators.scans import with_running_aggregates
from wardstar.storage.scratch import materialize


def running_volumes(
    transfusions: DataFrame, rebasing: Rebasing = Rebasing()
) -> DataFrame:
    """Compute volume, running total and year-to-date total per product and rebased start time."""
    volumes = materialize(
        transfusions.filter("starttime IS NOT NULL")
        .groupBy("itemid", rebase("starttime", rebasing).alias("rebased_start"))
        .agg(F.sum(or_zero("totalamount")).alias("volume_ml"))
        .withColumn("year", year("rebased_start"))
    )
    partition_cols = ["itemid", "year"]
    prior_years_window = (
        Window.partitionBy("itemid")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = volumes.groupBy(*partition_cols).agg(
        F.sum(F.sum("volume_ml")).over(prior_years_window).alias("opening_ml")
    )
    week = time_bucket("rebased_start", WEEK)
    ytd_aggs = {"year_to_date_ml": (F.sum, "volume_ml")}
    ytd_totals = with_running_aggregates(
        volumes, partition_cols, ["rebased_start"], week, ytd_aggs
    )
    return lookup_join(ytd_totals, opening_totals, partition_cols).select(
        "itemid",
        "rebased_start",
        "volume_ml",
        (or_zero("opening_ml") + col("year_to_date_ml")).alias("running_ml"),
        "year_to_date_ml",
    )


def find_volume_outliers(
    transfusions: DataFrame, iqr_multiplier: float = 3
) -> DataFrame:
    """Return transfusions more than ``iqr_multiplier`` IQRs outside their product's quartiles."""
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    quartiles = exact_quantiles(transfusions, ["itemid"], "totalamount", percentiles)
    volume = col("totalamount")
    lower = col("lower_quartile")
    upper = col("upper_quartile")
    margin = iqr_multiplier * (upper - lower)
    side = when(volume < lower - margin, "low").when(volume > upper + margin, "high")
    return (
        transfusions.join(materialize_and_broadcast_if_small(quartiles), "itemid")
        .select(
            "orderid", "hadm_id", "itemid", volume, lower, upper, side.alias("side")
        )
        .filter("side IS NOT NULL")
    )
