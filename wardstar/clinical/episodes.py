"""Sessionization of transfusions into episodes, and massive transfusion detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    lit,
    struct,
    when,
)

from wardstar.functions.times import HOUR, WEEK, seconds_between, time_bucket
from wardstar.operators.asof import Reach, count_distinct_in_range
from wardstar.operators.joins import lookup_join
from wardstar.operators.scans import with_running_aggregates
from wardstar.storage.scratch import materialize


def transfusion_episodes(transfusions: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Sessionize each stay's transfusions into episodes, splitting at gaps over ``gap_hours``.

    ``active_seconds`` counts overlapping time once: each interval contributes only the part that
    extends past the latest end time of the preceding intervals.
    """
    valid_transfusions = transfusions.filter("endtime >= starttime")
    events = materialize(
        valid_transfusions.groupBy("hadm_id", "starttime", "orderid", "itemid").agg(
            F.max("endtime").alias("endtime")
        )
    )
    stay_key = ["hadm_id"]
    week = time_bucket("starttime", WEEK)
    starts = events.groupBy("hadm_id", "starttime").agg(
        F.max("endtime").alias("endtime")
    )
    latest_end = {"busy_until": (F.max, "endtime")}
    starts = with_running_aggregates(
        starts, stay_key, ["starttime"], week, latest_end, inclusive=False
    )

    same_episode = seconds_between("busy_until", "starttime") <= gap_hours * HOUR
    added_seconds = greatest(
        seconds_between(greatest("starttime", "busy_until"), "endtime"), lit(0)
    )
    running_totals = {
        "episode": (F.sum, when(same_episode, 0).otherwise(1)),
        "active": (F.sum, "added"),
    }
    starts = with_running_aggregates(
        starts.withColumn("added", added_seconds),
        stay_key,
        ["starttime"],
        week,
        running_totals,
    )

    return (
        lookup_join(events, starts.drop("endtime"), ["hadm_id", "starttime"], "inner")
        .groupBy("hadm_id", col("episode").cast("int").alias("episode_number"))
        .agg(
            F.min("starttime").alias("episode_start"),
            F.max("endtime").alias("episode_end"),
            count_distinct("orderid").alias("bags"),
            count_distinct("itemid").alias("products"),
            (F.max("active") - F.min(col("active") - col("added"))).alias(
                "active_seconds"
            ),
        )
    )


def massive_transfusion_stays(
    red_cell_events: DataFrame, min_bags: int = 10, window_hours: int = 24
) -> DataFrame:
    """Find stays with at least ``min_bags`` bags started in a span of under ``window_hours``.

    Each order counts as one bag at its earliest start, so duplicates and corrections count once.
    """
    bags = (
        red_cell_events.filter("starttime IS NOT NULL")
        .groupBy("hadm_id", "orderid")
        .agg(F.min("starttime").alias("started"))
    )
    candidate_stays = (
        bags.groupBy("hadm_id")
        .agg(count("started").alias("total_bags"))
        .filter(col("total_bags") >= min_bags)
    )
    bags = materialize(lookup_join(bags, candidate_stays, ["hadm_id"], "inner"))

    window = Reach.before("started", window_hours * HOUR - 1)
    peak = F.min(struct((-col("members")).alias("fewer"), "started"))
    return (
        count_distinct_in_range(bags, bags, ["hadm_id"], window, "started", "orderid")
        .filter(col("members") >= min_bags)
        .groupBy("hadm_id")
        .agg(
            F.min("started").alias("reached_at"),
            F.max("members").alias("peak_bags"),
            peak["started"].alias("peak_at"),
            F.max("total_bags").alias("total_bags"),
        )
    )
