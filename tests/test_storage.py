from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from tests.support.tables import collect_sorted
from wardstar.storage import scratch
from wardstar.storage.files import Folder
from wardstar.storage.tables import BucketSpec, StoredTable, UpsertTable


def test_table_can_be_replaced_by_rows_derived_from_itself(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(spark.range(2))
    table.replace(table.read().withColumn("id", col("id") + 10))
    assert collect_sorted(StoredTable(spark, str(tmp_path)).read()) == [(10,), (11,)]
    assert collect_sorted(original_df) == [(0,), (1,)]


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label, value in (("a-1", 1), ("a-11", 2), ("a-1", 3)):
        table.append(spark.range(value, value + 1), label)
    assert collect_sorted(table.read()) == [(1,), (2,)]


def test_failed_writes_and_audits_leave_table_unchanged(spark, tmp_path):
    def fail_audit(df):
        raise ValueError(f"{df.count()} rows are too many")

    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).select(expr("1 DIV (id - 8) AS id")))
    with pytest.raises(ValueError, match="5 rows"):
        table.replace(spark.range(5), audit=fail_audit)
    assert collect_sorted(table.read()) == [(0,)]
    assert collect_sorted(table.replace(spark.range(7, 8))) == [(7,)]


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path / "none")).read()
    empty_df = StoredTable(spark, str(tmp_path / "none"), spark.range(1).schema).read()
    assert (empty_df.dtypes, empty_df.count()) == ([("id", "bigint")], 0)


def test_append_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), "x/../y")


def test_upserts_replace_all_rows_of_a_key_across_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "with space"), ["key"], compact_after=2)
    batches = {
        "one": [(1, "a"), (1, "b"), (2, "c")],
        "two": [(1, "d")],
        "three": [(3, "e"), (3, "f")],
        "four": [(2, "g")],
    }
    for label in (*batches, "one"):
        table.upsert(
            spark.createDataFrame(batches[label], "key int, value string"), label
        )
    assert collect_sorted(table.read()) == [(1, "d"), (2, "g"), (3, "e"), (3, "f")]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_compaction_does_not_rewrite_older_tiers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for batch_id in range(7):
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        table.compact(after=1)
    assert [version.tier for version in table.versions.current()] == [2, 1, 0]
    assert collect_sorted(table.read()) == [(batch_id,) for batch_id in range(7)]
    assert table.has("batch-0")


def test_read_prunes_buckets_by_requested_keys(spark, tmp_path):
    def open_table() -> StoredTable:
        return StoredTable(
            spark, str(tmp_path / "with space"), buckets=BucketSpec("id DIV 10", 8)
        )

    open_table().append(spark.range(0), "nothing")
    assert collect_sorted(open_table().read(near=spark.range(1))) == []
    open_table().append(spark.range(400), "all")
    scanned_ids = {
        row.id for row in open_table().read(near=spark.range(35, 36)).collect()
    }
    assert set(range(30, 40)) <= scanned_ids and len(scanned_ids) < 120
    assert open_table().read().count() == 400


def test_size_estimates_do_not_grow_in_a_loop(spark):
    df, estimates = spark.range(100), []
    for _ in range(4):
        df = scratch.store(df.join(df, "id").join(df, "id"))
        estimates.append(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    assert max(estimates) < 2 * estimates[0]


def test_cleanup_removes_only_scratch_directories_of_current_application(
    spark, tmp_path
):
    with scratch.stored_briefly(spark.range(1)) as df:
        scratch_file = Path(df.inputFiles()[0].removeprefix("file:"))
        assert scratch_file.exists()
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists() and not scratch_file.exists()


def stub_session(master: str, checkpoint_dir: str | None):
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        scratch.get_checkpoint_dir(stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(stub_session("yarn", None))
