"""Compare ordered and windowed operators with brute-force results on data with one hot key."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit

from tests.support.tables import assert_same_rows, at
from wardstar.operators.asof import (
    Reach,
    join_as_of_day,
    count_distinct_in_range,
    join_nearest_event,
)
from wardstar.operators.intervals import (
    as_point_intervals,
    as_intervals,
    overlap_join,
    join_overlapping_labels,
)
from wardstar.operators.quantiles import exact_quantiles
from wardstar.operators.scans import (
    RANGE_BLOCK,
    with_row_number,
    with_running_aggregates,
    with_range_blocks,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

START = at("2150-03-08 01:58")
REACHES = [
    (Reach.before("time", 7), range(-7, 1)),
    (Reach.before("time", 7, strictly=True), range(-7, 0)),
    (Reach.after("time", 10), range(0, 11)),
    (Reach.after("time", 1, strictly=True), range(1, 2)),
]


def random_key(rng):
    return rng.choice([1, 1, 1, 2, 3, 4])


def random_time(rng, seconds=300):
    return START + timedelta(seconds=rng.randrange(seconds))


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("sampled_blocks", [True, False])
def test_running_aggregates_match_native_window(spark, inclusive, sampled_blocks):
    rng = random.Random(1)
    rows = [
        (rng.choice([1, 1, 2, None]), step, rng.choice([None, *range(-5, 50)]))
        for step in range(-200, 200)
    ]
    df = spark.createDataFrame(rows, "key int, step int, value int")
    aggregates = {"total": (F.sum, "value"), "peak": (F.max, "value")}
    window = Window.partitionBy("key").orderBy("step")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    expected = df.select(
        "step", F.sum("value").over(window), F.max("value").over(window)
    )

    block = floor(col("step") / 16)
    if sampled_blocks:
        df = with_range_blocks(df, ["key", "step"])
        block = RANGE_BLOCK
    actual = with_running_aggregates(
        df, ["key"], ["step"], block, aggregates, inclusive=inclusive
    )
    assert_same_rows(
        actual.select("step", "total", "peak").collect(), expected.collect()
    )


def test_row_number_splits_hot_key_across_blocks(spark):
    df = spark.range(1000).withColumn("key", lit("hot"))
    block_sizes = (
        with_range_blocks(df, ["key", "id"]).groupBy(RANGE_BLOCK).count().collect()
    )
    assert max(row["count"] for row in block_sizes) < 250
    assert (
        with_row_number(df, ["key"], [desc("id")], "n")
        .filter("n + id != 1000")
        .isEmpty()
    )


def test_join_as_of_day_sums_events_up_to_row_date(spark):
    rng = random.Random(2)
    days = [date(2150, 1, 1) + timedelta(days=n) for n in range(40)]
    events = {(random_key(rng), rng.choice(days)): rng.randrange(9) for _ in range(50)}
    rows = [(rng.randrange(6), rng.choice([None, *days])) for _ in range(200)]
    actual = join_as_of_day(
        spark.createDataFrame(rows, "key int, asked date"),
        spark.createDataFrame(
            [(*k, v) for k, v in events.items()], "key int, day date, value int"
        ),
        ["key"],
        col("asked"),
        "day",
        {"total": (F.sum, "value")},
    )

    def expected_total(key, as_of):
        values = [
            v for (k, day), v in events.items() if k == key and as_of and day <= as_of
        ]
        return sum(values) if values else None

    assert_same_rows(actual.collect(), [(*row, expected_total(*row)) for row in rows])


@pytest.mark.parametrize(("reach", "offsets"), REACHES)
def test_range_joins_match_brute_force(spark, reach, offsets):
    rng = random.Random(3)
    rows = [(random_key(rng), random_time(rng)) for _ in range(400)] + [
        (1, None),
        (9, START),
    ]
    events = [(random_key(rng), random_time(rng), rng.randrange(5)) for _ in range(400)]
    events += [*events[:20], (1, None, 0)]
    left_df = spark.createDataFrame(rows, "key int, time timestamp_ntz")
    right_df = spark.createDataFrame(events, "key int, seen timestamp_ntz, member int")

    expected_counts, expected_nearest = [], []
    for key, time in rows:
        in_range = [
            (abs(seen - time), seen, member)
            for event_key, seen, member in events
            if event_key == key
            and time
            and seen
            and int((seen - time).total_seconds()) in offsets
        ]
        _, seen, member = min(in_range, default=(None, None, None))
        expected_counts.append((key, time, len({event[2] for event in in_range}), seen))
        expected_nearest.append((key, time, seen, member))

    assert_same_rows(
        count_distinct_in_range(
            left_df, right_df, ["key"], reach, "seen", "member"
        ).collect(),
        expected_counts,
    )
    deduplicated = right_df.groupBy("key", "seen").agg(F.min("member").alias("member"))
    actual = join_nearest_event(left_df, deduplicated, ["key"], reach, "seen", "event")
    assert_same_rows(
        actual.select("key", "time", "event.*").collect(), expected_nearest
    )


@pytest.mark.parametrize(
    ("seconds", "direct_rows"),
    [(300, 1000), (300, 30), (3_000_000, 30), (30_000, 12)],
    ids=["direct", "second-slots", "wide-slots", "narrow-slots"],
)
@pytest.mark.parametrize("left_is_instant", [False, True])
def test_each_overlap_counts_exactly_once(spark, seconds, direct_rows, left_is_instant):
    rng = random.Random(seconds)

    def random_interval(row_id):
        begin = random_time(rng, seconds)
        length = rng.choice(
            [-1, 0, 1, 2, rng.randrange(seconds // 50), rng.randrange(seconds)]
        )
        end = None if rng.random() < 0.05 else begin + timedelta(seconds=length)
        return random_key(rng), row_id, begin, end

    left, right = [random_interval(n) for n in range(150)], [
        random_interval(n % 3) for n in range(150)
    ]
    left += [
        (key, 200 + n, end, None)
        for n, (key, _, _, end) in enumerate(right[:20])
        if end
    ]
    schema_template = "key int, {} int, begin timestamp_ntz, end timestamp_ntz"
    left_df = spark.createDataFrame(left, schema_template.format("id"))
    right_df = spark.createDataFrame(right, schema_template.format("label"))
    if left_is_instant:
        left = [
            (key, n, begin, begin + timedelta(seconds=1)) for key, n, begin, _ in left
        ]
        left_df = as_point_intervals(left_df, "begin", "key", "id")
    else:
        left_df = as_intervals(left_df, "begin", "end", "key", "id", open_ended=True)
    right_df = as_intervals(right_df, "begin", "end", "key", "label", open_ended=True)

    max_time = at("9999-01-01")
    expected = Counter(
        (row_id, label)
        for key, row_id, begin, end in left
        for right_key, label, right_begin, right_end in right
        if key == right_key
        and max(begin, right_begin) < min(end or max_time, right_end or max_time)
    )
    aggregates = {"overlaps": (F.sum, lit(1))}
    actual = overlap_join(
        left_df, right_df, ["key"], ["label"], aggregates, direct_rows
    )
    totals = actual.groupBy("id", "label").sum("overlaps").collect()
    assert_same_rows(totals, [(*pair, count) for pair, count in expected.items()])
    labelled = join_overlapping_labels(
        left_df, right_df, ["key"], ["label"], direct_rows
    )
    assert_same_rows(labelled.select("id", "label").collect(), expected)


def test_exact_quantiles_match_sorting(spark):
    rng = random.Random(5)
    groups = {
        "hot": [rng.choice([7.0, rng.random() * 20]) for _ in range(1000)],
        None: [float(n) for n in range(10)],
        "one": [-3.0],
        "odd": [1.0, 1.0, 5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("empty", None)], "key string, value double")

    def nearest_rank(values, percentile):
        return sorted(values)[-(-len(values) * percentile // 100) - 1]

    actual = exact_quantiles(df, ["key"], "value", {"low": 25, "high": 90, "top": 100})
    expected = [
        (key, *(nearest_rank(v, p) for p in (25, 90, 100))) for key, v in groups.items()
    ]
    assert_same_rows(actual.collect(), expected)
    medians = exact_quantiles(df, ["key"], "value", {"median": 50}, midpoint=True)
    assert_same_rows(
        medians.collect(), [(k, statistics.median(v)) for k, v in groups.items()]
    )
