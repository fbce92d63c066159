"""Streaming aggregations per stay and per day, updated as rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from wardstar.config import ADMIT_EVENT, Rebasing
from wardstar.functions import times
from wardstar.functions.text import is_named
from wardstar.sources.selections import filter_to_event_stays
from wardstar.storage.scratch import materialize
from wardstar.storage.tables import UpsertTable
from wardstar.streaming import sinks
from wardstar.streaming.loads import deduplicate_stream
from wardstar.streaming.sinks import STAY_BUCKET_SPEC, LiveTable


def aggregate_product_usage(
    events_df: DataFrame, location: str, rebasing: Rebasing = Rebasing()
) -> LiveTable:
    """Aggregate count, volume and rebased hours of one product's timestamped administrations per stay."""
    duration_minutes = times.minutes_between(
        times.rebase("starttime", rebasing), times.rebase("endtime", rebasing)
    )
    usage_df = (
        events_df.filter("starttime IS NOT NULL AND endtime IS NOT NULL")
        .groupBy(col("hadm_id").alias("encounter_num"))
        .agg(
            count("*").alias("procedures_amount"),
            F.sum("totalamount").alias("total_product_to_admission_ml"),
            times.total_hours(duration_minutes).alias("total_procedures_time_hours"),
        )
    )
    return sinks.upsert_to_table(usage_df, ["encounter_num"], location)


def aggregate_daily_item_volume(
    events_df: DataFrame, items_df: DataFrame, location: str, late_after_hours: int = 24
) -> LiveTable:
    """Aggregate event count, volume and late-entry count per item and source date."""
    is_late = (
        times.seconds_between("starttime", "storetime") > late_after_hours * times.HOUR
    )
    daily_totals_df = (
        events_df.filter("starttime IS NOT NULL")
        .groupBy("itemid", col("starttime").cast("date").alias("start_day"))
        .agg(
            count("*").alias("events"),
            F.sum("totalamount").alias("volume_ml"),
            count_if(is_late).alias("late_events"),
        )
        .join(items_df.select("itemid", "label"), "itemid", "left")
        .select("itemid", "start_day", "label", "events", "volume_ml", "late_events")
    )
    return sinks.upsert_to_table(daily_totals_df, ["itemid", "start_day"], location)


def track_current_unit(transfers_df: DataFrame, location: str) -> LiveTable:
    """Track the latest transfer, admitting unit and transfer count for each stay.

    Transfers are ordered by time and ID, so arrival order doesn't matter. Re-sent rows are
    deduplicated before the shuffle, and each micro-batch reads only the buckets for its own stays.
    """
    transfer_struct = struct("intime", "transfer_id", "eventtype", "careunit").alias(
        "latest"
    )
    valid_df = transfers_df.filter("hadm_id IS NOT NULL AND intime IS NOT NULL")
    admission = when(is_named("latest.eventtype", ADMIT_EVENT), col("latest"))
    deduplicated_df = deduplicate_stream(
        valid_df.select("hadm_id", transfer_struct)
    ).withColumns({"admission": admission, "movements": lit(1).cast("bigint")})
    table_location = sinks.get_table_location(location)
    stays_table = UpsertTable(
        transfers_df.sparkSession,
        table_location,
        ["hadm_id"],
        deduplicated_df.schema,
        buckets=STAY_BUCKET_SPEC,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        grouped_by_stay = batch_df.union(
            filter_to_event_stays(stays_table.read(near=batch_df), batch_df)
        ).groupBy("hadm_id")
        merged_df = grouped_by_stay.agg(
            F.max("latest"), F.min("admission"), F.sum("movements")
        )
        stays_table.upsert(
            merged_df.toDF(*batch_df.columns), sinks.format_batch_label(batch_id)
        )

    def read_current_units() -> DataFrame:
        latest_columns = (
            f"latest.{name}"
            for name in ("transfer_id", "eventtype", "careunit", "intime")
        )
        admit_unit = col("admission.careunit").alias("admit_unit")
        return stays_table.read().select(
            "hadm_id", *latest_columns, admit_unit, "movements"
        )

    return LiveTable(
        sinks.create_batch_writer(deduplicated_df, location, write_batch),
        read_current_units,
    )
