from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import array, dayofmonth, explode

from tests.support.small_hospital import make_small_tables
from tests.support.tables import at, create_source_df, collect_sorted, write_source
from wardstar.incremental import dates, merges
from wardstar.incremental.transfusions import TransfusionLoader
from wardstar.sources.records import Records
from wardstar.star.builder import StarBuilder
from wardstar.star.constraints import ConstraintViolation
from wardstar.storage.tables import StoredTable


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"))


def create_timestamps_df(spark, *timestamps):
    return spark.createDataFrame(
        [(at(timestamp),) for timestamp in timestamps], "full_date timestamp_ntz"
    )


def test_append_timestamps_preserves_existing_rows(spark, table):
    dates.append_timestamps(
        table, create_timestamps_df(spark, "2150-01-02", "2150-01-02", "2150-01-04"), 1
    )
    initial_rows = collect_sorted(table.read())
    for upload_id in (2, 2, 3):
        dates.append_timestamps(
            table,
            create_timestamps_df(spark, "2150-01-01", "2150-01-02", "2150-01-03"),
            upload_id,
        )
    assert collect_sorted(table.read().filter("upload_id = 1")) == initial_rows
    assert [row[1] for row in collect_sorted(table.read(), "date_id", "upload_id")] == [
        2,
        1,
        2,
        1,
    ]


def test_backfill_preserves_existing_keys_and_is_idempotent(spark, table):
    schema = "date_id bigint, taarich_amiti timestamp_ntz, shana int"
    table.replace(spark.createDataFrame([(42, at("2013-07-07 02:30"), None)], schema))
    for _ in range(2):
        backfilled_df = dates.backfill_calendar(table)
        assert collect_sorted(backfilled_df) == [
            (42, at("2013-07-07 02:30"), 2013, 7, 7, 2, 30, 1, 3, 2)
        ]


def test_upsert_classifies_admissions_as_inserted_updated_or_unchanged(spark, table):
    def create_admissions_df(**locations):
        rows = [
            {"hadm_id": int(stay[1:]), "subject_id": 1, "discharge_location": location}
            for stay, location in locations.items()
        ]
        return create_source_df(spark, "admissions", rows)

    merges.upsert_admissions(
        table, create_admissions_df(s1=None, s2=None, s3="HOME", s4="HOME", s5="HOME")
    )
    updates_df = create_admissions_df(s1=None, s2="", s3=None, s4="home", s6="HOME")
    merged_df = merges.upsert_admissions(table, updates_df)
    assert collect_sorted(merged_df, "hadm_id", "discharge_location", "outcome") == [
        (1, None, "unchanged"),
        (2, "", "updated"),
        (3, None, "updated"),
        (4, "home", "updated"),
        (5, "HOME", "unchanged"),
        (6, "HOME", "inserted"),
    ]
    rerun_rows = collect_sorted(merges.upsert_admissions(table, updates_df))
    assert {row[-1] for row in rerun_rows} == {"unchanged"}

    with pytest.raises(ConstraintViolation):
        merges.upsert_admissions(
            table, updates_df.union(create_admissions_df(s6="twice"))
        )
    assert collect_sorted(table.read()) == rerun_rows


def test_late_arriving_earlier_admission_overwrites_even_with_nulls(spark, table):
    patients_df = create_source_df(spark, "patients", [{"subject_id": 1}])

    def upsert_patient(hadm_id, admittime, insurance):
        admission = {
            "subject_id": 1,
            "hadm_id": hadm_id,
            "admittime": admittime,
            "insurance": insurance,
        }
        merged_df = merges.upsert_patients(
            table, patients_df, create_source_df(spark, "admissions", [admission])
        )
        return collect_sorted(merged_df, "first_hadm_id", "insurance", "outcome")

    assert upsert_patient(5, at("2150-01-01"), "A") == [(5, "A", "inserted")]
    assert upsert_patient(6, at("2150-01-01"), "B") == [(5, "A", "unchanged")]
    assert upsert_patient(9, None, None) == [(9, None, "updated")]
    assert upsert_patient(1, at("2100-01-01"), "C") == [(9, None, "unchanged")]


def test_updated_at_changes_only_for_corrected_orders(spark, tmp_path):
    table = merges.order_table(spark, str(tmp_path))

    def merge(day, *versions):
        rows = [
            {
                "orderid": order_id,
                "hadm_id": 1,
                "itemid": 1,
                "storetime": store_time,
                "totalamount": amount,
            }
            for order_id, store_time, amount in versions
        ]
        now = datetime(2030, 1, day, 12, tzinfo=timezone.utc)
        merges.merge_corrections(
            table, create_source_df(spark, "inputevents", rows), day, now
        )
        orders_df = table.read().withColumn("day", dayofmonth("updated_at"))
        return collect_sorted(
            orders_df, "orderid", "totalamount", "first_totalamount", "day"
        )

    early, late = at("2150-01-01"), at("2150-01-02")
    merge(
        1,
        (1, early, 300.0),
        (2, late, 300.0),
        (3, None, None),
        (4, None, 5.0),
        (4, late, 7.0),
    )
    corrections = [(1, late, None), (2, early, 999.0), (3, None, 10.0), (4, early, 6.0)]
    expected = [
        (1, None, 300.0, 2),
        (2, 300.0, 999.0, 2),
        (3, 10.0, None, 2),
        (4, 7.0, 5.0, 1),
    ]
    assert merge(2, *corrections) == expected
    assert merge(3, *corrections) == expected


def test_interrupted_load_resumes_and_backfills_exactly_once(
    spark, tmp_path, monkeypatch
):
    star = StarBuilder(
        Records(spark, write_source(tmp_path / "source", **make_small_tables()))
    )
    events_df = star.records["inputevents"]
    items_df = star.records["d_items"]
    units_df = star.units()

    def fail_append(*args):
        raise OSError("the disk is gone")

    loader = TransfusionLoader(spark, str(tmp_path / "loaded"))
    loader.load(1, events_df.filter("orderid IN (2, 6)"), items_df, units_df)
    assert loader.facts.read().isEmpty()
    assert collect_sorted(
        loader.held.read(near=items_df.filter("itemid = 1")), "orderid"
    ) == [(2,)]
    monkeypatch.setattr(loader.facts, "append", fail_append)
    with pytest.raises(OSError):
        loader.load(2, events_df.filter("orderid = 1"), items_df, units_df)

    loader = TransfusionLoader(spark, str(tmp_path / "loaded"))
    for upload_id, order_ids in ((2, "1"), (2, "1"), (3, "3, 4, 5")):
        loader.load(
            upload_id, events_df.filter(f"orderid IN ({order_ids})"), items_df, units_df
        )
    facts_df = loader.facts.read()
    loaded_rows = [
        (upload, float(amount))
        for upload, amount in collect_sorted(facts_df, "upload_id", "quantity_num")
    ]
    assert loaded_rows == [(2, 280.12), (2, 350.0), (3, 300.0), (3, 375.0)]
    assert collect_sorted(loader.products.read(), "itemid", "upload_id") == [
        (1, 2),
        (2, 3),
    ]
    referenced_keys_df = facts_df.select(explode(array("start_date", "end_date")))
    assert collect_sorted(referenced_keys_df) == collect_sorted(
        loader.dates.read(), "date_id"
    )
