"""Transfusion safety analyses of hemoglobin readings, cultures and concurrent medications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if

from wardstar.functions.text import normalize_text
from wardstar.functions.times import HOUR, as_timestamp_ntz
from wardstar.operators.asof import Reach, count_distinct_in_range, join_nearest_event
from wardstar.operators.counts import with_repeated_id
from wardstar.operators.intervals import as_intervals, join_overlapping_labels
from wardstar.session import run_concurrently
from wardstar.storage.scratch import materialize


def hemoglobin_around_transfusion(
    red_cell_events: DataFrame, readings: DataFrame, window_hours: int = 24
) -> DataFrame:
    """Join each red-cell transfusion to the last reading up to its start and first after its end.

    If several readings share a timestamp, the lowest value is used.
    """
    transfusions = (
        red_cell_events.filter("endtime >= starttime")
        .select("hadm_id", "starttime", "endtime")
        .distinct()
    )
    min_readings = (
        readings.filter("valuenum IS NOT NULL")
        .groupBy("hadm_id", "charttime")
        .agg(F.min("valuenum").alias("value"))
    )
    windows = {
        "before": Reach.before("starttime", window_hours * HOUR),
        "after": Reach.after("endtime", window_hours * HOUR, strictly=True),
    }
    for side, window in windows.items():
        reading = col("reading")
        transfusions = (
            join_nearest_event(
                transfusions, min_readings, ["hadm_id"], window, "charttime", "reading"
            )
            .withColumns(
                {
                    f"{side}_time": reading["charttime"],
                    f"{side}_value": reading["value"],
                }
            )
            .drop("reading")
        )
    return transfusions.withColumn("rise", col("after_value") - col("before_value"))


def cultures_after_transfusion(
    cultures: DataFrame, transfusions: DataFrame, window_hours: int = 72
) -> DataFrame:
    """Find organisms first detected in a stay within ``window_hours`` after a transfusion began."""
    sample_time = coalesce("charttime", as_timestamp_ntz("chartdate"))
    first_findings = (
        cultures.filter("hadm_id IS NOT NULL AND org_name IS NOT NULL")
        .groupBy("hadm_id", "org_name")
        .agg(F.min(sample_time).alias("first_found"))
    )
    window = Reach.before("first_found", window_hours * HOUR, strictly=True)
    return (
        count_distinct_in_range(
            first_findings, transfusions, ["hadm_id"], window, "starttime", "orderid"
        )
        .filter("members > 0")
        .select(
            *first_findings.columns,
            col("nearest").alias("last_transfusion"),
            col("members").alias("bags"),
        )
    )


def low_hemoglobin_responses(
    low_readings: DataFrame, red_cell_events: DataFrame, window_hours: int = 6
) -> DataFrame:
    """Count the red-cell bags started at or within ``window_hours`` after each low reading."""
    min_readings = low_readings.groupBy("hadm_id", "charttime").agg(
        F.min("valuenum").alias("hemoglobin")
    )
    window = Reach.after("charttime", window_hours * HOUR)
    responses = count_distinct_in_range(
        min_readings, red_cell_events, ["hadm_id"], window, "starttime", "orderid"
    )
    return responses.select(
        *min_readings.columns,
        col("members").alias("bags"),
        col("nearest").alias("first_start"),
    )


def medications_during_transfusion(
    pharmacy: DataFrame, transfusions: DataFrame
) -> DataFrame:
    """Count the bags, pharmacy orders and stays in which each product and medication overlapped.

    Bags are joined to medication names, and orders to products. This avoids a many-to-many join
    between individual bags and orders on stays with many rows.
    """
    bags = as_intervals(
        transfusions, "starttime", "endtime", "hadm_id", "itemid", "orderid"
    )
    bags = materialize(bags.distinct())
    normalized = pharmacy.filter("medication IS NOT NULL").withColumn(
        "medication", normalize_text("medication")
    )
    orders = as_intervals(
        normalized, "starttime", "stoptime", "hadm_id", "medication", "pharmacy_id"
    )

    flagged_bags = with_repeated_id(bags, "orderid", within=["itemid"])
    bag_matches, order_matches = run_concurrently(
        pharmacy.sparkSession,
        lambda: join_overlapping_labels(
            flagged_bags, orders, ["hadm_id"], ["medication"]
        ),
        lambda: join_overlapping_labels(orders, bags, ["hadm_id"], ["itemid"]),
    )
    group_keys = ["itemid", "medication"]
    distinct_bags = count_if(col("repeated_id").isNull()) + count_distinct(
        "repeated_id"
    )
    order_counts = order_matches.groupBy(*group_keys).agg(
        count("*").alias("pharmacy_orders"), count_distinct("hadm_id").alias("stays")
    )
    return (
        bag_matches.groupBy(*group_keys)
        .agg(distinct_bags.alias("bags"))
        .join(order_counts, group_keys)
    )
