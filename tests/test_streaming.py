"""Test streaming queries with late-arriving data and failures between write and commit."""

import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.support.small_hospital import make_small_tables
from tests.support.tables import at, collect_sorted, write_source, write_table
from wardstar.session import map_concurrently
from wardstar.sources.records import Records
from wardstar.star.dimensions import time_values
from wardstar.streaming import loads, monitors, sinks, totals
from wardstar.streaming.feeds import Feeds


class FileStreamSource:
    def __init__(self, spark, base_dir: Path, table: str):
        self._folder = base_dir / table
        self._table = table
        self._folder.mkdir()
        self.feed = Feeds(Records(spark, str(base_dir)), str(base_dir))[table]

    def receive(self, *rows: dict) -> None:
        write_table(self._folder / f"{uuid.uuid4()}.parquet", self._table, rows)


@pytest.fixture
def events(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "inputevents")


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "live")


def make_transfusion_event(
    order_id: int, start_time: str, volume_ml: float | None = 100.0, stay: int = 1
) -> dict:
    ids = {"orderid": order_id, "hadm_id": stay}
    return ids | {
        "starttime": timestamp_at(start_time),
        "endtime": timestamp_at("23:00"),
        "totalamount": volume_ml,
    }


def timestamp_at(time_of_day: str):
    return at(f"2150-01-01 {time_of_day}")


def delete_last_commit(location: str) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commits_dir = Path(location, "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_events_are_deduplicated_after_batch_replay(events, location):
    deduplicated = loads.load_deduplicated_events(events.feed, location)
    events.receive(
        make_transfusion_event(1, "10:00"),
        make_transfusion_event(1, "10:00"),
        make_transfusion_event(2, "10:00", None),
    )
    deduplicated.catch_up()
    delete_last_commit(location)
    events.receive(
        make_transfusion_event(2, "10:00", None),
        make_transfusion_event(1, "10:00", 250.0),
        make_transfusion_event(1, "10:00"),
    )
    deduplicated.catch_up()
    assert collect_sorted(deduplicated.read(), "orderid", "totalamount") == [
        (1, 100.0),
        (1, 250.0),
        (2, None),
    ]


def test_totals_count_replayed_batch_once(events, location):
    usage = totals.aggregate_product_usage(events.feed, location)
    assert usage.read().isEmpty()
    events.receive(
        make_transfusion_event(1, "22:00"),
        make_transfusion_event(2, "21:00", None, stay=2),
    )
    usage.catch_up()
    delete_last_commit(location)
    events.receive(make_transfusion_event(3, "22:30"))
    totals.aggregate_product_usage(events.feed, location).catch_up()
    assert collect_sorted(usage.read()) == [(1, 2, 200.0, 1.5), (2, 1, None, 2.0)]


def test_late_event_merges_two_sessions(events, location):
    sessions = monitors.monitor_transfusion_sessions(events.feed, location)
    events.receive(
        make_transfusion_event(1, "01:00"),
        make_transfusion_event(2, "13:00"),
        make_transfusion_event(3, "19:00:01"),
        make_transfusion_event(4, "05:00", stay=2),
    )
    sessions.catch_up()
    assert sessions.read().count() == 4
    delete_last_commit(location)
    events.receive(make_transfusion_event(5, "07:00"))
    sessions.catch_up()
    assert collect_sorted(sessions.read()) == [
        (1, timestamp_at("01:00"), timestamp_at("13:00"), 3, 300.0),
        (1, timestamp_at("19:00:01"), timestamp_at("19:00:01"), 1, 100.0),
        (2, timestamp_at("05:00"), timestamp_at("05:00"), 1, 100.0),
    ]


def test_readings_join_transfusions_in_either_arrival_order(
    spark, tmp_path, events, location
):
    def make_reading(chart_time, value):
        return {"hadm_id": 1, "charttime": timestamp_at(chart_time), "valuenum": value}

    readings = FileStreamSource(spark, tmp_path, "chartevents")
    responses = monitors.monitor_low_hemoglobin_response(
        readings.feed, events.feed, location
    )
    readings.receive(make_reading("05:00", 6.5), make_reading("06:00", 7.0))
    events.receive(make_transfusion_event(1, "20:00"))
    responses.catch_up()
    assert collect_sorted(responses.read()) == [
        (1, timestamp_at("05:00"), 6.5, 0, None)
    ]

    readings.receive(make_reading("14:00", 6.0))
    events.receive(
        make_transfusion_event(2, "11:00"),
        make_transfusion_event(2, "10:00"),
        make_transfusion_event(3, "11:00:01"),
    )
    responses.catch_up()
    assert collect_sorted(responses.read()) == [
        (1, timestamp_at("05:00"), 6.5, 1, timestamp_at("10:00")),
        (1, timestamp_at("14:00"), 6.0, 1, timestamp_at("20:00")),
    ]


def test_late_timestamp_does_not_change_existing_date_keys(events, location):
    dates = loads.date_dimension(time_values(events.feed, ["starttime"]), location)
    events.receive(make_transfusion_event(1, "10:00"))
    dates.catch_up()
    before = collect_sorted(dates.read())
    delete_last_commit(location)
    events.receive(
        make_transfusion_event(2, "09:00"), make_transfusion_event(3, "10:00")
    )
    dates.catch_up()
    after = collect_sorted(dates.read())
    assert len(after) == 2 and after[1:] == before


def test_single_stay_batch_reads_only_matching_buckets(spark, tmp_path, events):
    def make_event(stay: int, day: int) -> dict:
        start = at(f"{2100 + stay}-01-0{day}")
        ids = {"orderid": day, "subject_id": 1, "hadm_id": stay, "itemid": 1}
        return ids | {
            "ordercategoryname": "blood",
            "starttime": start,
            "endtime": start,
        }

    history = [make_event(stay, 1) for stay in range(40)]
    admit_row = {"subject_id": 1, "eventtype": "admit", "careunit": "MICU"}
    transfers = [admit_row | {"hadm_id": stay} for stay in range(40)]
    tables = {
        "d_items": [{"itemid": 1}],
        "inputevents": history,
        "transfers": transfers,
    }
    records = Records(spark, write_source(tmp_path / "source", **tables))
    readings = FileStreamSource(spark, tmp_path, "chartevents").feed
    live_dir = tmp_path / "live"
    streams = [
        monitors.monitor_transfusion_sessions(events.feed, f"{live_dir}/sessions"),
        monitors.monitor_low_hemoglobin_response(
            readings, events.feed, f"{live_dir}/responses"
        ),
        loads.date_dimension(
            time_values(events.feed, ["starttime"]), f"{live_dir}/dates"
        ),
        loads.load_transfusion_facts(events.feed, records, f"{live_dir}/facts"),
    ]
    events.receive(*history)
    map_concurrently(spark, sinks.LiveTable.catch_up, streams)

    def is_unrelated_bucket(file: Path) -> bool:
        keys = {
            row.get("hadm_id", row.get("full_date"))
            for row in pq.read_table(file).to_pylist()
        }
        return not keys & {7, at("2107-01-01")}

    # Corrupt all unrelated buckets so that the next batch fails if it reads any of them.
    backups = {
        file: file.read_bytes()
        for file in live_dir.rglob("bucket*/*.parquet")
        if is_unrelated_bucket(file)
    }
    assert (
        len({file.relative_to(live_dir).parts[0] for file in backups}) == 4
        and len(backups) > 60
    )
    for file in backups:
        file.write_bytes(b"spoiled for the test")
    events.receive(make_event(7, 2))
    map_concurrently(spark, sinks.LiveTable.catch_up, streams)
    for file, content in backups.items():
        file.write_bytes(content)
    assert [stream.read().count() for stream in streams] == [41, 0, 41, 41]


def test_transfusion_is_pending_until_admit_row_arrives(
    spark, tmp_path, events, location
):
    tables = make_small_tables()
    first, _, third, fourth = tables["inputevents"][:4]
    source = write_source(
        tmp_path / "source", **tables | {"transfers": tables["transfers"][:1]}
    )
    records = Records(spark, source)
    facts = loads.load_transfusion_facts(
        events.feed, records, location, check_seconds=0
    )
    events.receive(first, third, first | {"hadm_id": 999})
    facts.catch_up()
    assert collect_sorted(facts.read(), "encounter_num") == [(101,)]

    write_source(tmp_path / "source", **tables)
    for batch in ([fourth], []):
        delete_last_commit(location)
        events.receive(*batch)
        facts.catch_up()
    assert collect_sorted(facts.read(), "encounter_num") == [(101,), (102,), (201,)]
    assert collect_sorted(
        loads.get_pending_events_table(records, location).read(), "hadm_id"
    ) == [(999,)]


def test_running_query_processes_new_files(events, location):
    usage = totals.aggregate_product_usage(events.feed, location)
    query = usage.follow(seconds=1)
    try:
        events.receive(make_transfusion_event(1, "22:00"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(usage.read()) == [(1, 1, 100.0, 1.0)]


def test_load_rejects_existing_table_without_checkpoint(events, location):
    Path(sinks.get_table_location(location)).mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="lost its progress"):
        loads.load_deduplicated_events(events.feed, location)
