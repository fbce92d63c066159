"""Parsing and aggregation of numeric values in free-text test results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    ltrim,
    regr_slope,
    struct,
    substring_index,
    trim,
    unix_date,
    when,
)

from wardstar.functions.text import (
    NUMBER_PATTERN,
    is_named,
    is_full_match,
    parse_unsigned_number,
)
from wardstar.functions.times import first_day_of_lookback
from wardstar.operators.asof import join_as_of_day


@dataclass(frozen=True)
class Measurement:
    """A numeric test, and the output columns for its date and value."""

    result_name: str
    date_column: str
    value_column: str


WEIGHT = Measurement("Weight (kg)", "weight_date", "weight_kg")
HEIGHT = Measurement("Height (cm)", "height_date", "height_cm")
PULSE = Measurement("Resting Pulse", "pulse_date", "pulse")

_VALUE_PATTERNS = {
    "number": f"-?{NUMBER_PATTERN}",
    "pair": f"{NUMBER_PATTERN}/{NUMBER_PATTERN}",
    "bound": f"[<>]{NUMBER_PATTERN}",
}


def parse_result_values(omr: DataFrame) -> DataFrame:
    """Classify each value (missing, number, pair, bound or text) and extract its numbers."""
    text = trim("result_value")
    kind = when(coalesce(text, lit("")) == "", "missing")
    for name, pattern in _VALUE_PATTERNS.items():
        kind = kind.when(is_full_match(text, pattern), name)

    def extract_number(index: int) -> Column:
        return ltrim(substring_index(text, "/", index), lit("<>")).try_cast("double")

    return omr.withColumn("value_kind", kind.otherwise("text")).withColumns(
        {
            "first_number": when(
                col("value_kind").isin(*_VALUE_PATTERNS), extract_number(1)
            ),
            "second_number": when(col("value_kind") == "pair", extract_number(-1)),
        }
    )


def daily_means(omr: DataFrame, measurements: Sequence[Measurement]) -> DataFrame:
    """Average each measurement by patient and date, dropping values that cannot be parsed."""
    name_filters = {
        m.value_column: is_named("result_name", m.result_name) for m in measurements
    }
    return (
        omr.filter(greatest(lit(False), *name_filters.values()))
        .withColumn("number", parse_unsigned_number("result_value"))
        .filter("number IS NOT NULL")
        .groupBy("subject_id", "chartdate")
        .agg(
            *(
                avg(when(condition, col("number"))).alias(name)
                for name, condition in name_filters.items()
            )
        )
    )


def stay_baselines(
    admissions: DataFrame,
    omr: DataFrame,
    measurements: Sequence[Measurement] = (WEIGHT, HEIGHT, PULSE),
    lookback_years: int = 2,
) -> DataFrame:
    """Return each measurement's latest daily mean in the lookback window up to each admission."""
    latest_aggs = {}
    for measurement in measurements:
        value = col(measurement.value_column)
        dated_value = struct("chartdate", value.alias("value"))
        latest_aggs[f"latest_{measurement.value_column}"] = (
            F.max,
            when(value.isNotNull(), dated_value),
        )

    stays = admissions.select("hadm_id", "subject_id", "admittime")
    admit_date = col("admittime").cast("date")
    daily = daily_means(omr, measurements)
    joined = join_as_of_day(
        stays, daily, ["subject_id"], admit_date, "chartdate", latest_aggs
    )

    columns = []
    for measurement, name in zip(measurements, latest_aggs, strict=True):
        is_recent = col(name)["chartdate"] >= first_day_of_lookback(
            "admittime", lookback_years
        )
        baseline = when(is_recent, col(name))
        columns.append(baseline["chartdate"].alias(measurement.date_column))
        columns.append(baseline["value"].alias(measurement.value_column))
    return joined.select("hadm_id", *columns)


def weight_trends(omr: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a least-squares line to each patient's daily weights and return its endpoints."""
    day = unix_date("chartdate")
    weight = col(WEIGHT.value_column)

    def predict_weight(epoch_day: Column) -> Column:
        return avg(weight) + regr_slope(weight, day) * (epoch_day - avg(day))

    return (
        daily_means(omr, [WEIGHT])
        .groupBy("subject_id")
        .agg(
            count("*").alias("measured_days"),
            F.min("chartdate").alias("first_date"),
            F.max("chartdate").alias("last_date"),
            predict_weight(F.min(day)).alias("start_kg"),
            predict_weight(F.max(day)).alias("end_kg"),
        )
        .filter(col("measured_days") >= min_days)
    )
