"""Aggregates over overlapping intervals that avoid a quadratic join on skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    shiftright,
    struct,
    when,
)

from wardstar.functions.times import END_OF_TIME, WEEK, to_seconds
from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    lookup_join,
    hash_repartition,
    union_all,
)
from wardstar.operators.scans import (
    Measure,
    measure_inputs,
    measure_aggregates,
    with_running_aggregates,
)
from wardstar.session import run_concurrently
from wardstar.storage.scratch import materialize

MAX_DIRECT_JOIN_ROWS = 128

# Candidate slot widths for skewed keys, as log2(seconds): from 4 minutes to 12 days.
_SLOT_BITS = (8, 12, 16, 20)


def as_intervals(
    df: DataFrame, start_col: str, end_col: str, *columns: str, open_ended: bool = False
) -> DataFrame:
    """Select ``columns`` with the interval ``[start_col, end_col)``, keeping only non-empty ones.

    With ``open_ended``, a null end means that the interval is ongoing.
    """
    end_seconds = (
        coalesce(to_seconds(end_col), lit(END_OF_TIME))
        if open_ended
        else to_seconds(end_col)
    )
    intervals = df.select(
        *columns, to_seconds(start_col).alias("_from"), end_seconds.alias("_until")
    )
    return intervals.filter("_from < _until")


def as_point_intervals(df: DataFrame, time_col: str, *columns: str) -> DataFrame:
    """Select ``columns`` with a one-second interval at ``time_col``, dropping null timestamps."""
    start_seconds = to_seconds(time_col)
    non_null_df = df.filter(col(time_col).isNotNull())
    return non_null_df.select(
        *columns, start_seconds.alias("_from"), (start_seconds + 1).alias("_until")
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    measures: Mapping[str, Measure],
    skew_threshold: int = MAX_DIRECT_JOIN_ROWS,
) -> DataFrame:
    """Join each left row to partial aggregates of the overlapping right rows with the same key.

    Both sides come from :func:`as_intervals` or :func:`as_point_intervals`. The result has the left
    columns, the right side's ``label_cols`` and the ``measures``. Each overlap is counted in
    exactly one result row, so aggregating the result equals aggregating all overlapping pairs.

    A key with at most ``skew_threshold`` rows on either side is joined directly, since its pair
    count is linear in its row count. Skewed keys are handled by :func:`_join_by_cells`.
    """
    right = right.select(
        *keys, *label_cols, *measure_inputs(measures), "_from", "_until"
    )
    direct_matches, skewed_sides = _split_skewed_keys(left, right, keys, skew_threshold)
    if not skewed_sides:
        return direct_matches
    skewed_matches = _join_by_cells(
        *skewed_sides, keys, label_cols, measures, skew_threshold
    )
    return union_all([direct_matches, skewed_matches.select(*direct_matches.columns)])


def join_overlapping_labels(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    skew_threshold: int = MAX_DIRECT_JOIN_ROWS,
) -> DataFrame:
    """Return each left row exactly once per overlapping right label. Left rows must be unique.

    For skewed keys, each label's intervals are first trimmed to be disjoint, and a left row is
    matched only to the first one that it overlaps.
    """
    right = right.select(*keys, *label_cols, "_from", "_until")
    left = left.withColumn("_span", struct("_from", "_until"))
    direct_matches, skewed_sides = _split_skewed_keys(left, right, keys, skew_threshold)
    matches = direct_matches.distinct()
    if skewed_sides:
        left, right = skewed_sides
        trimmed = materialize(_trim_overlaps(right, [*keys, *label_cols]))
        measures = {"_covered": (F.min, "_covered")}
        skewed_matches = _join_by_cells(
            left, trimmed, keys, label_cols, measures, skew_threshold
        )
        matches = union_all(
            [
                matches,
                skewed_matches.filter("_covered <= _span._from").select(
                    *matches.columns
                ),
            ]
        )
    return matches.drop("_span")


def _trim_overlaps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make each key's intervals disjoint, adding ``_covered``, the latest end of earlier ones."""
    longest_per_start = intervals.groupBy(*keys, "_from").agg(
        F.max("_until").alias("_until")
    )
    week = floor(col("_from") / WEEK)
    measures = {"_covered": (F.max, "_until")}
    return (
        with_running_aggregates(
            longest_per_start, keys, ["_from"], week, measures, inclusive=False
        )
        .fillna({"_covered": 0})
        .withColumn("_from", greatest("_from", "_covered"))
        .filter("_from < _until")
    )


def _split_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], skew_threshold: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the overlapping pairs for non-skewed keys, and each side's skewed rows, if any."""
    left_hot_keys, right_hot_keys = (
        side.groupBy(*keys).count().filter(col("count") > skew_threshold).select(*keys)
        for side in (left, right)
    )
    skewed_keys = left_hot_keys.join(right_hot_keys, list(keys))
    if skewed_keys.isEmpty():
        return _join_directly(left, right, keys), []

    skewed_keys = materialize_and_broadcast_if_small(skewed_keys)
    non_skewed_sides = (
        side.join(skewed_keys, list(keys), "left_anti") for side in (left, right)
    )
    skewed_sides = (
        side.join(skewed_keys, list(keys), "left_semi") for side in (left, right)
    )
    return _join_directly(*non_skewed_sides, keys), [
        materialize(hash_repartition(df, *df.columns)) for df in skewed_sides
    ]


def _join_directly(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    renamed_right = right.withColumnsRenamed(
        {"_from": "_other_from", "_until": "_other_until"}
    )
    return (
        left.join(renamed_right, list(keys))
        .filter("_from < _other_until AND _other_from < _until")
        .drop("_from", "_until", "_other_from", "_other_until")
    )


def _join_by_cells(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    label_cols: Sequence[str],
    measures: Mapping[str, Measure],
    skew_threshold: int,
) -> DataFrame:
    """Find overlaps by matching each side's start points to the other side's enclosing intervals.

    Time is divided into slots that each contain few right-side endpoints. In its two boundary
    slots, an interval is compared directly with the start points. The fully covered slots between
    them are grouped into segment tree cells of 1, 2, 4, ... slots. The right side is pre-aggregated
    per cell, so even an interval overlapping millions of rows takes only a few dozen lookups.
    """
    slot_bits = _choose_slot_bits(right, keys, skew_threshold)
    slot_keys = [*keys, "_slot"]
    cell_keys = [*keys, "_level", "_cell"]

    def aggregate_by(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return df.groupBy(*group_cols, *label_cols).agg(*measure_aggregates(measures))

    def match_left_starts() -> DataFrame:
        starts = _start_slots(left, slot_bits)
        boundary_matches = _join_directly(
            starts,
            materialize_and_broadcast_if_small(_partial_slots(right, slot_bits)),
            slot_keys,
        )
        if not (num_levels := _levels(right, slot_bits)):
            return boundary_matches
        slot_cells = _enclosing_cells(starts.select(*slot_keys).distinct(), num_levels)
        cell_aggregates = aggregate_by(
            _covering_cells(right, slot_bits, num_levels), cell_keys
        )
        slot_aggregates = materialize_and_broadcast_if_small(
            aggregate_by(
                lookup_join(slot_cells, cell_aggregates, cell_keys, "inner"), slot_keys
            )
        )
        return union_all([boundary_matches, starts.join(slot_aggregates, slot_keys)])

    def match_later_right_starts() -> DataFrame:
        trimmed_left = left.withColumn("_from", col("_from") + 1).filter(
            "_from < _until"
        )
        starts = _start_slots(right, slot_bits)
        boundary_matches = _join_directly(
            _partial_slots(trimmed_left, slot_bits),
            materialize_and_broadcast_if_small(starts),
            slot_keys,
        )
        if not (num_levels := _levels(trimmed_left, slot_bits)):
            return boundary_matches
        cell_aggregates = materialize_and_broadcast_if_small(
            aggregate_by(
                _enclosing_cells(aggregate_by(starts, slot_keys), num_levels), cell_keys
            )
        )
        return union_all(
            [
                boundary_matches,
                _covering_cells(trimmed_left, slot_bits, num_levels).join(
                    cell_aggregates, cell_keys
                ),
            ]
        )

    return union_all(
        run_concurrently(left.sparkSession, match_left_starts, match_later_right_starts)
    )


def _choose_slot_bits(
    intervals: DataFrame, keys: Sequence[str], skew_threshold: int
) -> int:
    """Return the widest slot, as log2(seconds), with at most ``skew_threshold`` endpoints per key.

    One-second slots are always a valid fallback, because an interval covers them fully or not at
    all. Open ends are ignored, as they lie on a slot boundary.
    """
    min_oversized_bits = (
        intervals.withColumn(
            "_at", explode(array_distinct(array("_from", col("_until") - 1)))
        )
        .filter(col("_at") < END_OF_TIME - 1)
        .withColumn("_bits", explode(lit(list(_SLOT_BITS))))
        .groupBy(*keys, "_bits", expr("shiftright(_at, _bits)"))
        .count()
        .filter(col("count") > skew_threshold)
        .agg(F.min("_bits"))
        .first()[0]
    )
    return max(
        (
            bits
            for bits in _SLOT_BITS
            if min_oversized_bits is None or bits < min_oversized_bits
        ),
        default=0,
    )


def _full_slot_range(slot_bits: int) -> tuple[Column, Column]:
    """Return the half-open range of slots that an interval fully covers."""
    return shiftright(col("_from") - 1, slot_bits) + 1, shiftright("_until", slot_bits)


def _start_slots(intervals: DataFrame, slot_bits: int) -> DataFrame:
    """Truncate each interval to its first second and assign it to that second's slot."""
    return intervals.withColumns(
        {"_until": col("_from") + 1, "_slot": shiftright("_from", slot_bits)}
    )


def _partial_slots(intervals: DataFrame, slot_bits: int) -> DataFrame:
    """Explode each interval into one row per slot that it only partially covers."""
    start_slot, end_slot = _full_slot_range(slot_bits)
    boundary_slots = array(
        shiftright("_from", slot_bits), shiftright(col("_until") - 1, slot_bits)
    )
    exploded = intervals.withColumn("_slot", explode(array_distinct(boundary_slots)))
    return exploded.filter((col("_slot") < start_slot) | (col("_slot") >= end_slot))


def _levels(intervals: DataFrame, slot_bits: int) -> int:
    """Return the number of segment tree levels needed for the longest interval's full slots."""
    start_slot, end_slot = _full_slot_range(slot_bits)
    return max(
        intervals.agg(F.max(end_slot - start_slot)).first()[0] or 0, 0
    ).bit_length()


def _explode_levels(df: DataFrame, num_levels: int) -> DataFrame:
    return df.withColumn("_level", explode(sequence(lit(0), lit(num_levels - 1))))


def _enclosing_cells(slots: DataFrame, num_levels: int) -> DataFrame:
    """Explode each slot into one row per segment tree cell that contains it."""
    return _explode_levels(slots, num_levels).withColumn(
        "_cell", expr("shiftright(_slot, _level)")
    )


def _covering_cells(intervals: DataFrame, slot_bits: int, num_levels: int) -> DataFrame:
    """Decompose each interval's full slots into one row per maximal cell, at most two per level."""
    start_cell = expr(f"shiftright(_from - 1, _level + {slot_bits}) + 1")
    end_cell = expr(f"shiftright(_until, _level + {slot_bits})")

    # The first or last full cell is needed when its sibling extends outside the interval.
    boundary_cells = array(
        when(start_cell.bitwiseAND(1) == 1, start_cell),
        when(end_cell.bitwiseAND(1) == 1, end_cell - 1),
    )
    return (
        _explode_levels(intervals, num_levels)
        .filter(start_cell < end_cell)
        .withColumn("_cell", explode(boundary_cells))
        .filter("_cell IS NOT NULL")
    )
