import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import expr, struct

from tests.support.tables import at
from wardstar.config import Rebasing
from wardstar.functions import numbers, text, times

whole_seconds = st.datetimes(datetime(1, 1, 1), datetime(9999, 12, 31)).map(
    lambda timestamp: timestamp.replace(microsecond=0)
)


def evaluate(spark, dtype: str, values: list, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


@search(max_examples=5, deadline=None, database=None)
@given(st.lists(whole_seconds, min_size=50, max_size=100))
def test_rebase_and_date_keys_match_python(spark, timestamps):
    timestamps = [
        *timestamps,
        at("2152-02-29 01:00"),
        at("2150-03-08 02:30"),
        at("2150-03-10 02:30"),
    ]
    key = times.date_key("x")
    actual = evaluate(
        spark,
        "timestamp_ntz",
        timestamps,
        struct(times.rebase("x"), key, times.date_key_to_timestamp(key)),
    )
    for timestamp, (rebased, date_key, decoded) in zip(timestamps, actual, strict=True):
        day = 28 if (timestamp.month, timestamp.day) == (2, 29) else timestamp.day
        assert rebased == timestamp.replace(year=timestamp.year // 25 + 1927, day=day)
        assert date_key == (timestamp - datetime.min) // timedelta(seconds=1) + 1
        assert decoded == timestamp


def test_rebase_uses_custom_parameters_and_preserves_null(spark):
    rebased = times.rebase("x", Rebasing(divisor=1, offset=-100))
    timestamps = [at("2152-02-29 01:02:03"), None]
    assert evaluate(spark, "timestamp_ntz", timestamps, rebased) == [
        at("2052-02-28 01:02:03"),
        None,
    ]


def test_minutes_between_truncates_toward_zero_and_ignores_dst(spark):
    start = expr("TIMESTAMP_NTZ '2013-03-10 01:30:00'")
    ends = [
        at("2013-03-10 03:30"),
        at("2013-03-10 01:31:59"),
        at("2013-03-10 01:28:01"),
        None,
    ]
    minutes = times.minutes_between(start, "x")
    assert evaluate(spark, "timestamp_ntz", ends, minutes) == [120, 1, -1, None]


def test_lookback_includes_boundary_day_only_at_midnight(spark):
    admit_times = [at("2150-06-01"), at("2150-06-01 00:00:01")]
    admit_times += [at("2152-02-29"), at("2152-02-29 08:00")]
    assert evaluate(
        spark, "timestamp_ntz", admit_times, times.first_day_of_lookback("x", 2)
    ) == [
        date(2148, 6, 1),
        date(2148, 6, 2),
        date(2150, 2, 28),
        date(2150, 3, 1),
    ]


def test_rounded_measures_are_exact_decimals_at_every_magnitude(spark):
    rng = random.Random(1)
    values = [280.125, 1.015, -0.005, 0.015, 9999999999999.99]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(14) for _ in range(5000)]
    rounded = evaluate(
        spark, "double", values, numbers.round_measure("x").cast("decimal(18,5)")
    )
    assert rounded == [Decimal(round(value * 100)) / 100 for value in values]
    assert rounded[:2] == [Decimal("280.12"), Decimal("1.01")]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (lambda: text.is_named("x", "Admit "), [True, True, False, False, False, None]),
        (lambda: text.mentions("x", "DMI"), [True, True, True, True, False, None]),
    ],
)
def test_name_matching_ignores_only_case_and_trailing_spaces(
    spark, expression, expected
):
    variants = ["admit", "ADMIT  ", " admit", "admit\t", "", None]
    assert evaluate(spark, "string", variants, expression()) == expected


def test_parses_only_plain_unsigned_numbers(spark):
    valid = {" 79.6 ": 79.6, "007": 7.0, "123456789.5": 123456789.5}
    invalid = [
        "70\n",
        "\t70",
        "7,5",
        "1e3",
        "5.",
        ".5",
        "-1",
        "1234567890",
        "٨٠",
        "NaN",
        "",
    ]
    actual = evaluate(
        spark, "string", [*valid, *invalid], text.parse_unsigned_number("x")
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]
