"""Streaming monitors that merge or update earlier results when late data arrives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when

from wardstar.clinical.safety import low_hemoglobin_responses
from wardstar.functions.times import HOUR, seconds_between, time_bucket
from wardstar.operators.joins import lookup_join, union_all
from wardstar.sources.selections import filter_to_event_stays
from wardstar.storage.scratch import materialize
from wardstar.storage.tables import (
    BucketSpec,
    StoredTable,
    UpsertTable,
    create_empty_df,
)
from wardstar.streaming import sinks
from wardstar.streaming.sinks import STAY_BUCKET_SPEC, LiveTable


def _build_partial_sessions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate by stay and time slot. A slot spans ``gap_seconds``, so its events share a session."""
    return (
        events.groupBy("hadm_id", time_bucket("starttime", gap_seconds).alias("slot"))
        .agg(
            F.min("starttime").alias("first_start"),
            F.max("starttime").alias("last_start"),
            count("*").alias("events"),
            F.sum("totalamount").alias("volume_ml"),
        )
        .drop("slot")
    )


def _merge_partial_sessions(partial_sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge partial sessions at most ``gap_seconds`` apart. A stay's time span bounds its partition size."""
    stay_window = Window.partitionBy("hadm_id").orderBy("first_start")
    prev_max_start = F.max("last_start").over(
        stay_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = when(
        seconds_between(prev_max_start, "first_start") <= gap_seconds, 0
    ).otherwise(1)
    return (
        partial_sessions.withColumn("opens", is_new_session)
        .withColumn("session", F.sum("opens").over(stay_window))
        .groupBy("hadm_id", "session")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("events").alias("events"),
            F.sum("volume_ml").alias("volume_ml"),
        )
        .drop("session")
    )


def monitor_transfusion_sessions(
    events: DataFrame,
    location: str,
    gap_hours: int = 6,
    buckets: BucketSpec = STAY_BUCKET_SPEC,
) -> LiveTable:
    """Sessionize each stay's transfusions, grouping those that start at most ``gap_hours`` apart.

    Without a watermark, ``session_window`` would rewrite all sessions in every batch. Instead, each
    batch reads only the buckets for its stays and upserts only those stays' sessions.
    """
    gap_seconds = gap_hours * HOUR
    events = events.filter("starttime IS NOT NULL").select(
        "hadm_id", "starttime", "totalamount"
    )
    table_path = sinks.get_table_location(location)
    schema = _build_partial_sessions(events, gap_seconds).schema
    session_table = UpsertTable(
        events.sparkSession, table_path, ["hadm_id"], schema, buckets=buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_sessions = filter_to_event_stays(
            session_table.read(near=batch_df), batch_df
        )
        partial_sessions = union_all(
            [_build_partial_sessions(batch_df, gap_seconds), existing_sessions]
        )
        session_table.upsert(
            _merge_partial_sessions(partial_sessions, gap_seconds),
            sinks.format_batch_label(batch_id),
        )

    return LiveTable(
        sinks.create_batch_writer(events, location, process_batch), session_table.read
    )


def monitor_low_hemoglobin_response(
    readings: DataFrame,
    red_cell_events: DataFrame,
    location: str,
    threshold: float = 7,
    window_hours: int = 6,
    buckets: BucketSpec = STAY_BUCKET_SPEC,
) -> LiveTable:
    """Match each reading below ``threshold`` to red-cell bags started in the next ``window_hours``.

    Without a watermark, a stream-stream join can't emit unmatched readings, so both streams are
    appended to an event log. Each batch reads the log buckets for its stays once and recomputes
    responses for the readings within a window of its rows.
    """
    spark = readings.sparkSession
    low_readings = readings.filter(col("valuenum") < threshold).select(
        "hadm_id", "charttime", "valuenum"
    )
    bags = red_cell_events.filter("starttime IS NOT NULL").select(
        "hadm_id", "starttime", "orderid"
    )
    slot = time_bucket(coalesce("charttime", "starttime"), window_hours * HOUR)
    events = union_all([low_readings, bags]).withColumn("slot", slot)

    def compute_responses(
        candidate_readings: DataFrame, candidate_bags: DataFrame
    ) -> DataFrame:
        timed_readings = candidate_readings.filter("charttime IS NOT NULL")
        return low_hemoglobin_responses(timed_readings, candidate_bags, window_hours)

    event_log = StoredTable(spark, f"{location}/arrivals", events.schema, buckets)
    empty_df = create_empty_df(spark, events.schema)
    key_cols = ["hadm_id", "charttime"]
    schema = compute_responses(empty_df, empty_df).schema
    response_table = UpsertTable(
        spark, sinks.get_table_location(location), key_cols, schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = sinks.format_batch_label(batch_id)
        new_events = event_log.append(batch_df, label)
        # A row can affect its own slot and the previous one; recomputing them also needs the next slot.
        required_slots = (
            new_events.withColumn("offset", explode(lit([-1, 0, 1])))
            .groupBy("hadm_id", (col("slot") + col("offset")).alias("slot"))
            .agg((F.min("offset") <= 0).alias("due"))
        )
        history_df = materialize(
            lookup_join(
                event_log.read(near=new_events),
                required_slots,
                ["hadm_id", "slot"],
                "inner",
            )
        )
        response_table.upsert(
            compute_responses(history_df.filter("due"), history_df), label
        )
        event_log.compact()

    return LiveTable(
        sinks.create_batch_writer(events, location, process_batch), response_table.read
    )
