"""Test the physical plan properties that determine whether the jobs scale."""

import re
import shutil
from threading import Barrier

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, repeat

from tests.support.tables import assert_matches_sql, physical_plan, collect_sorted
from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    filter_by_keys,
    lookup_join,
)
from wardstar.plain_sql import load_statement
from wardstar.quality.source_checks import find_key_violations
from wardstar.reports.jobs import product_usage_report
from wardstar.session import apply_defaults, map_concurrently
from wardstar.sources.records import Records
from wardstar.star.builder import StarBuilder
from wardstar.star.jobs import admissions_rebased
from wardstar.star.model import DATES
from wardstar.star.views import ROLE_VIEWS


def test_lookup_join_with_aggregate_splits_skewed_partition(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(90_000, numPartitions=12).selectExpr(
        "IF(rand(1) < 0.34, 0, id) key", "id"
    )
    totals_df = spark.range(90_000).groupBy(expr("id DIV 2").alias("key")).count()
    joined_df = (
        lookup_join(df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.max("id"), F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


def test_table_is_broadcast_only_if_measured_size_is_within_limit(
    spark, as_on_a_cluster
):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), 1000))
    for limit, expect_broadcast in ((200_000, True), (50_000, False)):
        df = spark.range(1000).join(
            materialize_and_broadcast_if_small(lookup_df, limit), "id"
        )
        assert len(df.collect()) == 100
        assert ("BroadcastHashJoin" in physical_plan(df)) is expect_broadcast


def test_filter_by_keys_uses_semi_join_above_collect_limit(spark):
    df, keys_df = spark.range(10), spark.range(3, 7)
    for limit, expect_semi_join in ((4, False), (3, True)):
        filtered_df = filter_by_keys(df, keys_df, "id", limit)
        assert collect_sorted(filtered_df) == [(3,), (4,), (5,), (6,)]
        assert ("LeftSemi" in physical_plan(filtered_df)) is expect_semi_join


def test_full_rows_are_shuffled_only_for_violating_keys(
    spark, awkward_source, as_on_a_cluster
):
    violations_df = find_key_violations(
        Records(spark, awkward_source)["inputevents"], ["orderid"]
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)", physical_plan(violations_df), re.MULTILINE
    )
    assert operators.index("BroadcastHashJoin") < operators.index("Exchange")


def test_date_views_expose_full_dimension_from_available_tables(
    spark, awkward_source, tmp_path
):
    admissions_rebased(spark, awkward_source)
    for view in ROLE_VIEWS:
        assert_matches_sql(
            spark.table(view), awkward_source, load_statement("date_dimension")
        )
    shutil.copy(f"{awkward_source}/admissions.parquet", tmp_path)
    assert (
        admissions_rebased(spark, str(tmp_path)).count()
        and spark.table(ROLE_VIEWS[0]).count()
    )


def test_date_dimension_scans_each_table_once_and_shuffles_once(spark, awkward_source):
    plan = physical_plan(StarBuilder(Records(spark, awkward_source)).dimension(DATES))
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == 8
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_apply_defaults_preserves_user_settings(spark, settings):
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "9"})
    apply_defaults(spark)
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor") == "9"


def test_concurrent_actions_inherit_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def action(name):
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "main")
    assert map_concurrently(spark, action, "ab") == {
        "a": ("main", "a"),
        "b": ("main", "b"),
    }
