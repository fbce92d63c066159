"""As-of and sliding-window joins whose cost is the sum of the input sizes, not their product.

Instead of joining every row to every event with the same key, both sides are unioned into one
timeline with at most a few entries per timestamp, and a running aggregate forward-fills the event
values. The time range therefore bounds the data one task processes per key, even for skewed keys.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from wardstar.functions.numbers import or_zero
from wardstar.functions.times import from_seconds, to_seconds
from wardstar.operators.joins import lookup_join, union_all
from wardstar.operators.scans import Measure, measure_inputs


def _forward_fill_aggregates(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add to each row the aggregates of its key's events at or before its ``_at``."""
    join_keys = [*keys, "_at"]
    probes = df.select(*join_keys).distinct().withColumn("_probe", lit(True))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_at", asc_nulls_first("_probe"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregates = (
        union_all([events.select(*join_keys, *measure_inputs(measures)), probes])
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, (agg_fn, _) in measures.items()
            }
        )
        .filter("_probe")
        .drop("_probe")
    )
    return lookup_join(df, aggregates, join_keys)


def join_as_of_day(
    df: DataFrame,
    daily_events: DataFrame,
    keys: Sequence[str],
    as_of_day: Column,
    event_day_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Add to each row the aggregates of its key's events on or before ``as_of_day``.

    ``daily_events`` must have one row per key and day. Rows with no matching events get nulls.
    """
    events = daily_events.withColumn("_at", col(event_day_col)).filter(
        "_at IS NOT NULL"
    )
    return _forward_fill_aggregates(
        df.withColumn("_at", as_of_day), events, keys, measures
    ).drop("_at")


@dataclass(frozen=True)
class Reach:
    """An inclusive time range from ``near`` to ``far`` seconds before or after a row's timestamp."""

    time: str
    near: int
    far: int
    backward: bool

    @classmethod
    def before(cls, time_col: str, seconds: int, *, strictly: bool = False) -> "Reach":
        return cls(time_col, int(strictly), seconds, backward=True)

    @classmethod
    def after(cls, time_col: str, seconds: int, *, strictly: bool = False) -> "Reach":
        return cls(time_col, int(strictly), seconds, backward=False)

    @property
    def width(self) -> int:
        return self.far - self.near + 1

    @property
    def _direction(self) -> int:
        # Negating the timestamps turns a lookahead into a lookback.
        return 1 if self.backward else -1

    def place_rows(self, df: DataFrame) -> DataFrame:
        """Add ``_at``, the end of the row's window, and ``_slot``, its window-sized time slot."""
        window_end = to_seconds(self.time) * self._direction - self.near
        return df.withColumns(
            {"_at": window_end, "_slot": floor(window_end / self.width)}
        )

    def place_events(self, events: DataFrame, time_col: str) -> DataFrame:
        """Add ``_at`` and replicate each event into the two slots whose rows can match it."""
        slot = floor(col("_at") / self.width)
        return (
            events.filter(col(time_col).isNotNull())
            .withColumn("_at", to_seconds(time_col) * self._direction)
            .withColumn("_slot", explode(array(slot, slot + 1)))
        )

    def covers(self, position: Column) -> Column:
        return position > col("_at") - self.width

    def time_at(self, position: Column) -> Column:
        return from_seconds(position * self._direction)


def join_nearest_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_range: Reach,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's nearest event in ``time_range`` as the struct ``output_col``, or null if none.

    ``events`` must have one row per key and ``time_col``.
    """
    payload_cols = [column for column in events.columns if column not in keys]
    measures = {
        output_col: (F.max, struct("_at", struct(*payload_cols).alias("event")))
    }
    joined = _forward_fill_aggregates(
        time_range.place_rows(df),
        time_range.place_events(events, time_col),
        [*keys, "_slot"],
        measures,
    )
    nearest = col(output_col)
    event_in_range = when(time_range.covers(nearest["_at"]), nearest["event"])
    return joined.withColumn(output_col, event_in_range).drop("_at", "_slot")


def count_distinct_in_range(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_range: Reach,
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``members`` and ``nearest``: the exact distinct count of ``value_col`` among the key's
    events in ``time_range``, and the timestamp of the nearest such event.

    A slot is one window wide, so within a slot each value leaves the window at most once and
    enters it at most once. The count is the running sum of these deltas.
    """
    slot_keys = [*keys, "_slot"]
    slotted_events = time_range.place_events(
        events.select(*keys, value_col, time_col), time_col
    )
    in_current_slot = col("_at") >= col("_slot") * time_range.width
    value_times = slotted_events.groupBy(*slot_keys, value_col).agg(
        F.max(when(~in_current_slot, col("_at"))).alias("_carried"),
        F.min(when(in_current_slot, col("_at"))).alias("_first"),
    )

    def make_delta(position: Column, delta: int) -> Column:
        return struct(position.alias("_at"), lit(delta).alias("_change"))

    # A value's last event in the previous slot counts until it expires or the value next occurs.
    previous_at = col("_carried")
    first_at = col("_first")
    previous_until = when(
        previous_at.isNotNull(), least(previous_at + time_range.width, first_at)
    )
    deltas = value_times.select(
        *slot_keys,
        inline(
            array(
                make_delta(previous_at, 1),
                make_delta(previous_until, -1),
                make_delta(first_at, 1),
            )
        )
    ).filter("_at IS NOT NULL")
    timeline = (
        union_all(
            [
                deltas,
                slotted_events.select(*slot_keys, "_at", col("_at").alias("_event")),
            ]
        )
        .groupBy(*slot_keys, "_at")
        .agg(F.sum("_change").alias("_change"), F.max("_event").alias("_event"))
    )
    measures = {"members": (F.sum, "_change"), "nearest": (F.max, "_event")}
    nearest = col("nearest")
    return (
        _forward_fill_aggregates(
            time_range.place_rows(df), timeline, slot_keys, measures
        )
        .withColumns(
            {
                "members": or_zero("members"),
                "nearest": when(
                    time_range.covers(nearest), time_range.time_at(nearest)
                ),
            }
        )
        .drop("_at", "_slot")
    )
