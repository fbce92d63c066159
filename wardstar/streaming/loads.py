"""Streaming loads for events, facts and the date dimension."""

import hashlib
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import IntegerType

from wardstar.incremental.dates import YEAR_BUCKETS, append_timestamps
from wardstar.operators.joins import hint_if_small
from wardstar.sources.records import Records
from wardstar.sources.selections import filter_events_by_items, distinct_stay_ids
from wardstar.star import facts
from wardstar.star.builder import StarBuilder
from wardstar.star.model import DATES
from wardstar.storage.scratch import materialize
from wardstar.storage.tables import BucketSpec, StoredTable
from wardstar.streaming import sinks
from wardstar.streaming.sinks import STAY_BUCKET_SPEC, LiveTable


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines
    them before the shuffle. The batch timestamp, which is stable across replays, identifies new rows.
    """
    grouped = stream.withColumn("_batch", current_timestamp()).groupBy(*stream.columns)
    return (
        grouped.agg((F.min("_batch") == F.max("_batch")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def load_deduplicated_events(events: DataFrame, location: str) -> LiveTable:
    """Append events to a table, dropping exact duplicates. Rows that differ in any column are kept."""
    return sinks.append_to_table(deduplicate_stream(events), location)


class _AdmitRowCache:
    """A cache of the source's admit rows, bucketed by stay and refreshed when transfers change."""

    def __init__(
        self, records: Records, location: str, buckets: BucketSpec, check_seconds: float
    ):
        self.table = StoredTable(records.spark, location, buckets=buckets)
        self._records = records
        self._check_seconds = check_seconds
        self._next_check = time.monotonic()

    def renew(self) -> None:
        if time.monotonic() < self._next_check:
            return
        source_state = repr(self._records.source.state_of("transfers"))
        fingerprint = hashlib.sha256(source_state.encode()).hexdigest()[:16]
        if [version.label for version in self.table.versions.current()] != [
            fingerprint
        ]:
            units = StarBuilder(self._records.reopened()).units()
            self.table.replace(units.filter("careunit IS NOT NULL"), label=fingerprint)
        self._next_check = time.monotonic() + self._check_seconds

    def edition(self) -> int:
        return self.table.versions.current()[-1].number

    def of(self, events: DataFrame) -> DataFrame:
        """Return the admit rows for the events' stays. For small batches, no other rows are shuffled."""
        admit_rows = self.table.read(near=events)
        return materialize(
            admit_rows.join(
                hint_if_small(distinct_stay_ids(events)), "hadm_id", "left_semi"
            )
        )


def get_pending_events_table(records: Records, location: str) -> StoredTable:
    """Return the table of transfusions awaiting an admit row in :func:`load_transfusion_facts`."""
    return StoredTable(records.spark, f"{location}/held")


def load_transfusion_facts(
    events: DataFrame,
    records: Records,
    location: str,
    check_seconds: float = 600,
    buckets: BucketSpec = STAY_BUCKET_SPEC,
) -> LiveTable:
    """Append transfusion facts from an event stream. Measures that overflow become null.

    Blood products come from ``records`` at stream setup, while transfers are polled for changes
    every ``check_seconds``. Events whose stay has no admit row with a care unit are saved as
    pending and retried in the first batch after the transfers change.
    """
    builder = StarBuilder(records)
    timed_events = events.filter("starttime IS NOT NULL AND endtime IS NOT NULL")
    transfusions = filter_events_by_items(timed_events, builder.blood_items)

    def build_facts(df: DataFrame, units: DataFrame) -> DataFrame:
        return facts.normalize_fact_columns(facts.transfusion_facts(df, units))

    schema = build_facts(transfusions, builder.units()).schema
    fact_table = StoredTable(records.spark, sinks.get_table_location(location), schema)
    admit_cache = _AdmitRowCache(records, f"{location}/admits", buckets, check_seconds)
    pending_table = get_pending_events_table(records, location)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = sinks.format_batch_label(batch_id)
        # A replayed batch must see the same admit rows that produced its committed facts.
        if not fact_table.has(label):
            admit_cache.renew()
        cache_label = f"admits-{admit_cache.edition()}"
        if pending_table.has(f"{cache_label}-{label}"):
            return
        should_retry = pending_table.exists() and not pending_table.has(
            f"{cache_label}-*"
        )
        input_df = materialize(
            batch_df.unionByName(pending_table.read()) if should_retry else batch_df
        )
        units = admit_cache.of(input_df)
        fact_table.append(build_facts(input_df, units), label)
        unmatched_df = input_df.join(units, facts.STAY_KEYS, "left_anti")
        (pending_table.replace if should_retry else pending_table.append)(
            unmatched_df, label=f"{cache_label}-{label}"
        )
        fact_table.compact()
        pending_table.compact()

    return LiveTable(
        sinks.create_batch_writer(transfusions, location, process_batch),
        fact_table.read,
    )


def date_dimension(timestamps: DataFrame, location: str) -> LiveTable:
    """Append new ``full_date`` values from a stream to the stored date dimension.

    Values are deduplicated against the dimension itself, so the query is stateless. Each batch
    reads only the buckets for the years it contains.
    """
    schema = DATES.schema.add("upload_id", IntegerType())
    dimension = StoredTable(
        timestamps.sparkSession,
        sinks.get_table_location(location),
        schema,
        YEAR_BUCKETS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_timestamps(
            dimension, batch_df, batch_id, label=sinks.format_batch_label(batch_id)
        )

    return LiveTable(
        sinks.create_batch_writer(timestamps, location, process_batch), dimension.read
    )
