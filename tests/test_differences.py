"""Tests that comparing timestamps and date keys in hourly buckets gives exact results."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, lit

from tests.support.tables import collect_sorted
from wardstar.operators.time_sets import (
    masks_with_duplicates,
    missing_keys,
    filter_by_key_membership,
)
from wardstar.quality import differences
from wardstar.star import dimensions, model
from wardstar.star.constraints import declared_columns
from wardstar.star.store import CheckedTable
from wardstar.storage import copies


class StubStar:
    def __init__(self, spark, dates_df, facts=(), unit_key=1):
        units_df = spark.createDataFrame(
            [(unit_key, "admit", "CCU")], model.PROVIDERS.schema
        )
        self._dimensions = {model.DATES: dates_df, model.PROVIDERS: units_df}
        facts_df = spark.createDataFrame(
            list(facts), "ENCOUNTER_NUM long, START_DATE long"
        )
        facts_df = facts_df.withColumn("PROVIDER_ID", lit(unit_key))
        self._facts = facts_df.select(*declared_columns(facts_df, model.FACTS, None))

    def dimension(self, table):
        return self._dimensions[table]

    def facts(self):
        return self._facts


def create_minutes_df(spark, count: int):
    timestamp_expr = (
        "TIMESTAMP_NTZ '2152-02-28 23:00:07' + CAST(id AS INTERVAL MINUTE) AS full_date"
    )
    return spark.range(count).selectExpr(timestamp_expr)


def test_bitmask_operations_match_python_sets(spark):
    rng = random.Random(1)
    left_keys, right_keys = (
        [None, *rng.sample(range(-4000, 4000, 20), 200)] for _ in range(2)
    )
    left_df, right_df = (
        spark.createDataFrame([(k,) for k in keys], "k long")
        for keys in (left_keys, right_keys)
    )
    assert collect_sorted(missing_keys(left_df, right_df, "k")) == [
        (k,) for k in sorted({*left_keys} - {*right_keys})
    ]
    common_keys = {*left_keys} & {*right_keys} - {None}
    for shared, expected in ((True, common_keys), (False, {*left_keys} - common_keys)):
        assert {
            row.k
            for row in filter_by_key_membership(
                left_df, right_df, "k", shared=shared
            ).collect()
        } == expected
    assert masks_with_duplicates(left_df, "k").isEmpty()


def test_date_dimension_built_by_hour_is_validated_and_stored(spark, tmp_path):
    dates_df = dimensions.date_dimension(create_minutes_df(spark, 1600))
    assert collect_sorted(dates_df) == collect_sorted(
        dimensions.derive_date_attributes(create_minutes_df(spark, 1600))
    )
    duplicate_df = dimensions.date_dimension(create_minutes_df(spark, 1))
    null_key_df = duplicate_df.withColumn("date_id", lit(None).cast("long"))
    table = CheckedTable(spark, str(tmp_path), model.DATES)
    for invalid_df, reasons in (
        (duplicate_df, [("repeated_key",)] * 2),
        (null_key_df, [("date_id",)]),
    ):
        table.load(dates_df.union(invalid_df), "dates", None)
        assert collect_sorted(table.quarantined(), "reasons") == reasons
        assert table.accepted().count() == 1601 - len(reasons)


def test_only_unmatched_dates_are_compared_row_by_row(spark, monkeypatch):
    rows = [
        row.asDict()
        for row in dimensions.derive_date_attributes(
            create_minutes_df(spark, 200)
        ).collect()
    ]
    subsecond_time = rows[4]["full_date"].replace(microsecond=500_000)
    changed_rows = [rows[1] | {"shana": None}, rows[2] | {"daka": 3}, rows[3], rows[3]]
    changed_rows += [
        rows[4] | {"full_date": subsecond_time},
        rows[4] | {"full_date": None},
        *rows[5:],
    ]
    old_star, new_star = (
        StubStar(spark, spark.createDataFrame(date_rows, model.DATES.schema))
        for date_rows in (rows, changed_rows)
    )
    original_row_differences = differences.row_differences
    compared_counts = []

    def spy_row_differences(old_df, new_df, key):
        compared_counts.extend([old_df.count(), new_df.count()])
        return original_row_differences(old_df, new_df, key)

    monkeypatch.setattr(differences, "row_differences", spy_row_differences)
    diff_df = differences.differences_by_key(old_star, new_star, [model.DATES])
    assert {row[1]: row[2:] for row in diff_df.collect()} == {
        "2152-02-28 23:00:07": (1, 0, 1, 0),
        "2152-02-28 23:01:07": (1, 1, 1, 1),
        "2152-02-28 23:02:07": (1, 1, 1, 1),
        "2152-02-28 23:03:07": (1, 2, 0, 1),
        "2152-02-28 23:04:07": (1, 0, 1, 0),
        "2152-02-28 23:04:07.5": (0, 1, 0, 1),
        None: (0, 1, 0, 1),
    }
    # The first hour contains a duplicate, so all of its rows are compared. Later hours are skipped.
    assert compared_counts == [60, 61]


def test_fact_diff_resolves_surrogate_keys_in_each_star(spark):
    dates_df = dimensions.derive_date_attributes(create_minutes_df(spark, 2))
    old_star = StubStar(
        spark, dates_df.withColumn("date_id", expr("daka + 1L")), [(1, 1), (2, 1)]
    )
    rekeyed_df = dates_df.withColumn("date_id", expr("2L - daka"))
    for unit_key in (1, 9):
        new_star = StubStar(spark, rekeyed_df, [(1, 2), (2, 1)], unit_key)
        diff_df = differences.differences_by_key(old_star, new_star, [model.FACTS])
        assert collect_sorted(diff_df) == [("observation_fact", "2", 1, 1, 1, 1)]


@pytest.mark.parametrize("columns", [["id", "twice"], ["id"]])
def test_files_are_copied_verbatim_unless_they_have_extra_columns(
    spark, tmp_path, monkeypatch, columns
):
    monkeypatch.setattr(copies, "MIN_COPIED_BYTES", 1)
    source = str(tmp_path / "old rows")
    target = str(tmp_path / "new rows")
    spark.range(9).selectExpr("id", "2 * id AS twice").write.parquet(source)
    df = spark.read.parquet(source).select(*columns)
    copies.copy_table(df, target)
    assert collect_sorted(spark.read.parquet(target)) == collect_sorted(df)
    source_bytes, target_bytes = (
        {f.read_bytes() for f in Path(path).glob("*.parquet")}
        for path in (source, target)
    )
    assert (source_bytes == target_bytes) is (len(columns) == 2)
