"""Transfusion outcomes: wait times, mortality, length of stay and readmissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from wardstar.functions.numbers import or_zero
from wardstar.functions.times import DAY, HOUR, minutes_between, seconds_between
from wardstar.operators.quantiles import with_exact_quantiles
from wardstar.operators.scans import (
    RANGE_BLOCK,
    with_running_aggregates,
    with_range_blocks,
)
from wardstar.sources.selections import mark_transfused
from wardstar.storage.scratch import materialize

# Minimum bag count for each dose band.
DOSE_BANDS = {"0": 0, "1-2": 1, "3-5": 3, "6-9": 6, "10+": 10}


def stay_hours() -> Column:
    """Return the length of stay in hours, or null if it is negative or a timestamp is missing."""
    seconds = seconds_between("admittime", "dischtime")
    return when(seconds >= 0, seconds / HOUR)


def outcomes_by_dose(admissions: DataFrame, red_cell_events: DataFrame) -> DataFrame:
    """Summarize in-hospital deaths and length of stay by admission type and red-cell dose band."""
    doses = red_cell_events.groupBy("hadm_id").agg(
        count_distinct("orderid").alias("bags")
    )
    bands = [
        when(or_zero("bags") >= min_bags, band)
        for band, min_bags in reversed(DOSE_BANDS.items())
    ]
    stays = materialize(
        admissions.join(doses, "hadm_id", "left").select(
            "admission_type",
            coalesce(*bands).alias("dose_band"),
            col("deathtime").isNotNull().alias("died"),
            stay_hours().alias("hours"),
        )
    )
    group_keys = ["admission_type", "dose_band"]
    summary = stays.groupBy(*group_keys).agg(
        count("*").alias("stays"),
        count_if("died").alias("deaths"),
        (count_if("died") / count("*")).alias("death_share"),
        avg("hours").alias("mean_hours"),
    )
    return with_exact_quantiles(
        summary, stays, group_keys, "hours", {"median_hours": 50}, midpoint=True
    )


def time_to_first_transfusion(
    admissions: DataFrame, transfusions: DataFrame
) -> DataFrame:
    """Summarize the minutes from admission to first transfusion, by admission type."""
    first_starts = transfusions.groupBy("hadm_id").agg(
        F.min("starttime").alias("first_start")
    )
    stays = materialize(
        admissions.join(first_starts, "hadm_id", "left").select(
            "admission_type", minutes_between("admittime", "first_start").alias("wait")
        )
    )
    summary = stays.groupBy("admission_type").agg(
        count("*").alias("stays"),
        count("wait").alias("timed_stays"),
        avg("wait").alias("mean_minutes"),
    )
    percentiles = {"median_minutes": 50, "p90_minutes": 90}
    return with_exact_quantiles(
        summary, stays, ["admission_type"], "wait", percentiles
    ).select("admission_type", "stays", "timed_stays", *percentiles, "mean_minutes")


def readmissions(
    admissions: DataFrame, transfusions: DataFrame, within_days: int = 30
) -> DataFrame:
    """Return each transfused stay with a live discharge, and the patient's next admission if any.

    Discharges and admissions form one timeline per patient, scanned in reverse time order. A stay
    whose discharge is recorded before its admission can match itself, in which case the admission
    that follows it is used instead.
    """
    stays = mark_transfused(admissions, transfusions).withColumn(
        "followed",
        col("transfused") & col("dischtime").isNotNull() & col("deathtime").isNull(),
    )
    discharge_time = when(col("followed"), col("dischtime"))
    events = array(
        struct(col("admittime").alias("at"), lit(True).alias("admitted")),
        struct(discharge_time.alias("at"), lit(False).alias("admitted")),
    )
    timeline = stays.select(
        "subject_id", "hadm_id", "transfused", "followed", inline(events)
    ).filter("at IS NOT NULL")

    is_admission = col("admitted")
    desc_order = [desc("at"), desc("admitted"), desc("hadm_id")]
    next_admission = {
        "next": (F.min, when(is_admission, struct("at", "hadm_id", "transfused")))
    }
    blocks = with_range_blocks(timeline, ["subject_id", *desc_order])
    scanned = with_running_aggregates(
        blocks, ["subject_id"], desc_order, RANGE_BLOCK, next_admission, inclusive=False
    )

    next_after_discharge = F.min(when(~is_admission, col("next")))
    next_after_admission = F.min(when(is_admission, col("next")))
    is_self_match = next_after_discharge["hadm_id"] == col("hadm_id")
    gap_seconds = seconds_between("dischtime", "next.at")
    return (
        scanned.filter("followed")
        .groupBy("hadm_id", "subject_id")
        .agg(
            F.min(when(~is_admission, col("at"))).alias("dischtime"),
            when(is_self_match, next_after_admission)
            .otherwise(next_after_discharge)
            .alias("next"),
        )
        .select(
            "hadm_id",
            "subject_id",
            col("next.hadm_id").alias("next_hadm_id"),
            (gap_seconds / DAY).alias("gap_days"),
            col("next.transfused").alias("next_transfused"),
            coalesce(gap_seconds <= within_days * DAY, lit(False)).alias("readmitted"),
        )
    )
