"""Incremental maintenance of the date dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardstar.config import Rebasing
from wardstar.functions.times import calendar_attributes
from wardstar.incremental import upload_label
from wardstar.operators.joins import hint_if_small
from wardstar.operators.time_sets import distinct_times
from wardstar.star.dimensions import derive_date_attributes
from wardstar.storage.scratch import materialize
from wardstar.storage.tables import BucketSpec, StoredTable

# Bucket by year so that incoming timestamps are only compared against the matching years.
YEAR_BUCKETS = BucketSpec("year(full_date)")


def append_timestamps(
    dimension: StoredTable,
    incoming: DataFrame,
    upload_id: int,
    rebasing: Rebasing = Rebasing(),
    label: str | None = None,
) -> None:
    """Append the ``full_date`` values missing from the dimension, tagged with ``upload_id``.

    Existing rows aren't rewritten, and for a small upload they aren't shuffled either. Keys are
    derived from timestamps, so new keys can't collide with existing ones.
    """
    label = label or upload_label(upload_id)
    if dimension.has(label):
        return
    times = distinct_times(incoming, "full_date")
    if dimension.exists():
        times = materialize(times)
        existing = dimension.read(near=times).join(
            hint_if_small(times), "full_date", "left_semi"
        )
        times = times.join(existing, "full_date", "left_anti")
    new_rows = derive_date_attributes(times, rebasing).withColumn(
        "upload_id", lit(upload_id)
    )
    dimension.append(new_rows, label)
    dimension.compact()


def backfill_calendar(dimension: StoredTable) -> DataFrame:
    """Recompute each row's calendar columns from its rebased timestamp, keeping other columns."""
    return dimension.replace(
        dimension.read().withColumns(calendar_attributes("taarich_amiti"))
    )
