"""Forecasts each product's monthly demand by exponential smoothing with a seasonal index.

Events are first aggregated to one row per product and month, so all later steps work on series
whose length is bounded by the number of months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    trunc,
    try_divide,
    var_samp,
    when,
    year,
)

from wardstar.config import Rebasing
from wardstar.functions.numbers import or_zero
from wardstar.functions.times import rebased_year
from wardstar.operators.joins import union_all
from wardstar.storage.scratch import materialize

# Candidate smoothing weights. Each product uses the one with the lowest one-month-ahead error.
SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)

# Z-score for a two-sided 90% prediction interval.
_INTERVAL_Z_SCORE = 1.645


def monthly_demand(
    transfusions: DataFrame, events: DataFrame, rebasing: Rebasing = Rebasing()
) -> DataFrame:
    """Aggregate bags and volume per product and rebased month, filling missing months with zeros.

    Each order is deduplicated to one bag, using its earliest start time and latest recorded volume,
    so that duplicates and corrections don't count as demand. ``month`` is the number of months
    since January of year 0. ``coverage`` is the fraction of the month covered by the data,
    estimated from the ``events`` of all items.
    """
    bags = (
        transfusions.filter("starttime IS NOT NULL")
        .groupBy("itemid", "hadm_id", "orderid")
        .agg(
            F.min("starttime").alias("started"),
            F.max(struct("storetime", "totalamount"))["totalamount"].alias("ml"),
        )
    )
    month = rebased_year("started", rebasing) * 12 + F.month("started") - 1
    monthly_usage = materialize(
        bags.groupBy("itemid", month.alias("month")).agg(
            count("*").alias("bags"), F.sum(greatest("ml", lit(0))).alias("volume_ml")
        )
    )
    all_months = monthly_usage.agg(sequence(F.min("month"), F.max("month"))).scalar()
    month_spine = (
        monthly_usage.select("itemid")
        .distinct()
        .withColumn("months", all_months)
        .select("itemid", explode("months").alias("month"))
    )
    return (
        union_all([monthly_usage, month_spine])
        .groupBy("itemid", "month", _year().alias("year"))
        .agg(F.sum("bags").alias("bags"), F.sum("volume_ml").alias("volume_ml"))
        .join(_compute_yearly_coverage(events, rebasing), "year", "left")
        .fillna(0, ["bags", "volume_ml", "coverage"])
        .drop("year")
    )


def _compute_yearly_coverage(events: DataFrame, rebasing: Rebasing) -> DataFrame:
    """Return each rebased year's active stays as a fraction of a complete year's (1 if complete).

    Fewer source years map to the first and last rebased years than to the others, which would
    otherwise look like a sharp drop in demand. Coverage counts distinct stays per month rather than
    bags, so that real changes in blood usage are preserved.
    """
    stay_months = events.filter("starttime IS NOT NULL").select(
        "hadm_id", trunc(col("starttime").cast("date"), "month").alias("month")
    )
    span = F.max(year("month")) - F.min(year("month"))
    years = materialize(
        stay_months.distinct()
        .groupBy(rebased_year("month", rebasing).alias("year"))
        .agg(span.alias("span"), count("*").alias("stays"))
    )
    stays_by_span = years.groupBy("span").agg(avg("stays").alias("stays"))
    full_year_baseline = stays_by_span.agg(F.max(struct("span", "stays"))).scalar()
    fraction = when(col("span") < col("full.span"), col("stays") / col("full.stays"))
    coverage = least(fraction, lit(1)).alias("coverage")
    return years.withColumn("full", full_year_baseline).select("year", coverage)


def _year() -> Column:
    return floor(col("month") / 12).cast("int")


def _month_of_year() -> Column:
    return pmod("month", lit(12)) + 1


def _compute_seasonal_indexes(demand: DataFrame) -> DataFrame:
    """Compute each calendar month's demand relative to the yearly mean, shrunk toward 1.

    The shrinkage is the fraction of between-month variance explained by year-to-year noise.
    """
    year_window = Window.partitionBy("itemid", _year())
    complete_years = demand.withColumns(
        {
            "year_mean": avg("bags").over(year_window),
            "months": count("*").over(year_window),
        }
    ).filter("months = 12 AND year_mean > 0")
    ratio = col("bags") / col("year_mean")
    raw_indexes = complete_years.groupBy(
        "itemid", _month_of_year().alias("month_of_year")
    ).agg(avg(ratio).alias("ratio"), (var_samp(ratio) / count("*")).alias("noise"))
    product_window = Window.partitionBy("itemid")
    shrinkage = try_divide(
        avg("noise").over(product_window), var_samp("ratio").over(product_window)
    )
    with_reliability = raw_indexes.withColumn("trust", greatest(1 - shrinkage, lit(0)))
    seasonal_index = 1 + col("trust") * (col("ratio") - 1)
    return with_reliability.select(
        "itemid", "month_of_year", seasonal_index.alias("season"), "trust"
    )


def _with_seasonal_index(df: DataFrame, seasonal_indexes: DataFrame) -> DataFrame:
    with_month_of_year = df.withColumn("month_of_year", _month_of_year())
    joined = with_month_of_year.join(
        seasonal_indexes, ["itemid", "month_of_year"], "left"
    )
    return joined.fillna({"season": 1.0, "trust": 0.0})


def _exponential_smoothing(series: Column, weight: Column) -> Column:
    """Smooth a series, returning its final ``level`` and summed squared one-step-ahead ``error``.

    A partially covered month is scaled up to a full month and down-weighted by its coverage.
    """

    def update_state(state: Column, observation: Column) -> Column:
        adjusted = try_divide(
            observation["bags"], observation["coverage"] * observation["season"]
        )
        level = coalesce(state["level"], adjusted)
        residual = or_zero(adjusted - level)
        return struct(
            (level + weight * observation["coverage"] * residual).alias("level"),
            (state["error"] + observation["coverage"] * residual * residual).alias(
                "error"
            ),
        )

    initial_state = struct(
        lit(None).cast("double").alias("level"), lit(0.0).alias("error")
    )
    return aggregate(series, initial_state, update_state)


def forecast_demand(demand: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast bags, a 90% prediction interval and volume from :func:`monthly_demand` output.

    Forecast months are assumed to have full coverage.
    """
    demand = materialize(demand)
    seasonal_indexes = _compute_seasonal_indexes(demand)
    observation = struct("month", "bags", "coverage", "season")
    histories = (
        _with_seasonal_index(demand, seasonal_indexes)
        .groupBy("itemid")
        .agg(
            sort_array(collect_list(observation)).alias("series"),
            F.sum("coverage").alias("covered_months"),
            F.max("month").alias("last_month"),
            or_zero(try_divide(F.sum("volume_ml"), F.sum("bags"))).alias("ml_per_bag"),
        )
    )
    error_rank_window = Window.partitionBy("itemid").orderBy("fit.error", "weight")
    months_ahead = col("months_ahead")
    future_months = (
        histories.withColumn("weight", explode(lit(list(SMOOTHING_WEIGHTS))))
        .withColumn("fit", _exponential_smoothing(col("series"), col("weight")))
        .withColumn("place", row_number().over(error_rank_window))
        .filter("place = 1")
        .withColumn("months_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("month", col("last_month") + months_ahead)
    )
    bags = or_zero(col("fit.level") * col("season"))

    # In-sample error understates forecast error, so inflate it as in Akaike's final prediction error.
    # The parameters are the level, the smoothing weight and the seasonal indexes after shrinkage.
    num_months = col("covered_months")
    num_params = 2 + 11 * col("trust")
    inflation_factor = (num_months + num_params) / greatest(
        num_months - num_params, lit(1)
    )
    variance = col("fit.error") / num_months * inflation_factor
    margin = _INTERVAL_Z_SCORE * sqrt(
        variance * (1 + (months_ahead - 1) * col("weight") ** 2)
    )
    return _with_seasonal_index(future_months, seasonal_indexes).select(
        "itemid",
        make_date(_year(), "month_of_year", lit(1)).alias("month_start"),
        months_ahead,
        bags.alias("forecast_bags"),
        greatest(bags - margin, lit(0)).alias("low_bags"),
        (bags + margin).alias("high_bags"),
        (bags * col("ml_per_bag")).alias("forecast_ml"),
    )
