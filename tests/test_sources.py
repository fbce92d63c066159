import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support.tables import (
    assert_same_rows,
    at,
    connect_duckdb,
    collect_sorted,
    write_source,
)
from wardstar.sources.conversion import ConversionPolicy
from wardstar.sources.extracts import EXTRACT_CSV_OPTIONS, extract_file_name, ingest
from wardstar.sources.jobs import patient_sample_extract
from wardstar.sources.receipts import profile_ingested_tables
from wardstar.sources.records import Records, SchemaMismatch
from wardstar.sources.sampling import write_patient_sample
from wardstar.sources.schemas import SOURCE_TABLES

OMR_HEADER = "subject_id,chartdate,result_name,result_value\n"


def test_all_tables_round_trip_through_csv_extracts(spark, awkward_source, tmp_path):
    source_dfs = Records(spark, awkward_source).open(SOURCE_TABLES)
    for table, df in source_dfs.items():
        df.write.options(**EXTRACT_CSV_OPTIONS).csv(
            str(tmp_path / "extracts" / extract_file_name(table))
        )
    ingest(spark, str(tmp_path / "extracts"), str(tmp_path / "typed"))
    ingested = Records(spark, str(tmp_path / "typed"))
    for table, df in source_dfs.items():
        assert collect_sorted(ingested[table]) == collect_sorted(df), table


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    # These records are intentionally malformed.
    malformed = [
        "x,2150-01-01,a,b",
        '2,2150-02-30,"two\nlines",b',
        "3,2150-01-01",
        "4,,a,b,extra",
    ]
    valid = ['1,2150-01-01,"",', "1,2150-01-01, é ,5"]
    (tmp_path / "omr.csv").write_text(
        OMR_HEADER + "\n".join(valid + malformed), encoding="utf-8"
    )
    ingested = ingest(spark, str(tmp_path), str(tmp_path / "typed"), ["omr"])

    day = date(2150, 1, 1)
    assert collect_sorted(ingested["omr"].loaded) == [
        (1, day, "", None),
        (1, day, " é ", "5"),
    ]
    assert [
        row[0] for row in collect_sorted(ingested["omr"].quarantined, "raw_record")
    ] == sorted(malformed)
    assert collect_sorted(profile_ingested_tables(ingested)) == [
        ("omr", "chartdate", 2, 4, 0, 1, None),
        ("omr", "result_name", 2, 4, 0, 2, 3),
        ("omr", "result_value", 2, 4, 1, 1, 1),
        ("omr", "subject_id", 2, 4, 0, 1, None),
    ]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_with_lf_and_crlf_endings(
    spark, tmp_path, ending
):
    values = ["a\nb", "a\r\nb", "a\rb", "plain"]
    lines = [
        OMR_HEADER.strip(),
        *(f'1,2150-01-01,name,"{value}"' for value in values),
        "",
    ]
    (tmp_path / "in box").mkdir()
    (tmp_path / "in box" / "omr.csv").write_bytes(ending.join(lines).encode())
    ingested = ingest(
        spark, str(tmp_path / "in box"), str(tmp_path / "typed"), ["omr"]
    )["omr"]
    assert collect_sorted(ingested.loaded, "result_value") == [
        (value,) for value in values
    ]


def test_conversion_uses_source_time_zone_and_rejects_lossy_casts(spark, tmp_path):
    def round_trip(table: str, *exprs: str) -> list[tuple]:
        df = spark.range(1).selectExpr(*exprs)
        df.write.parquet(f"{tmp_path}/{table}.parquet", "overwrite")
        return collect_sorted(
            Records(spark, str(tmp_path), ConversionPolicy("Asia/Kathmandu"))[table]
        )

    utc_time_expr = "TIMESTAMP '2150-03-08 02:30:00Z' ordertime"
    assert round_trip("poe", utc_time_expr) == [(at("2150-03-08 08:15"),)]
    string_exprs = ("'A' icd_code", "'Title' long_title")
    assert round_trip("d_icd_diagnoses", "9.0 icd_version", *string_exprs) == [
        ("A", 9, "Title")
    ]
    for version in ("9.5D", "3000000000"):
        with pytest.raises(SchemaMismatch, match="would change 1 of icd_version"):
            round_trip("d_icd_diagnoses", f"{version} icd_version", *string_exprs)
    with pytest.raises(SchemaMismatch, match="should be int but is string"):
        round_trip("d_icd_diagnoses", "'9' icd_version", *string_exprs)


def test_ingest_fails_on_header_mismatch(spark, tmp_path):
    (tmp_path / "omr.csv").write_text(
        "subject_id,chartdate,result_value,result_name\n1,,a,b\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        ingest(spark, str(tmp_path), str(tmp_path / "typed"), ["omr"])


def test_patient_sample_is_stable_when_rows_are_reordered_or_added(spark, tmp_path):
    def sample_patients(name, ids, **options):
        source = write_source(
            tmp_path / name, patients=[{"subject_id": s} for s in ids]
        )
        target = str(tmp_path / f"{name}-sample")
        records = Records(spark, source)
        sampled_tables = write_patient_sample(
            records, target, tables=["patients"], **options
        )
        return {
            row[0] for row in collect_sorted(sampled_tables["patients"], "subject_id")
        }

    subject_ids = list(range(2**40, 2**40 + 10_000))
    sampled_ids = sample_patients("first", subject_ids)
    assert abs(len(sampled_ids) - 1000) <= 120
    extended_ids = random.Random(1).sample([*subject_ids, *range(-500, 500)], 11_000)
    assert sample_patients("grown", extended_ids) & set(subject_ids) == sampled_ids
    assert sample_patients("half", subject_ids, share=0.5) > sampled_ids
    assert len(sample_patients("reseeded", subject_ids, seed=2) & sampled_ids) < 200


def test_sample_includes_all_records_of_sampled_patients(spark, sample_data):
    source = str(sample_data / "sf0.01")
    sampled_rows = patient_sample_extract(spark, source).collect()
    tables = ("admissions", "transfers", "inputevents", "diagnoses_icd", "omr")
    counts_sql = ", ".join(
        f"(SELECT count(*) FROM {table} WHERE subject_id = p.subject_id)"
        for table in tables
    )
    all_rows = (
        connect_duckdb(source)
        .execute(f"SELECT subject_id, {counts_sql} FROM patients p")
        .fetchall()
    )
    sampled_ids = {row.subject_id for row in sampled_rows}
    assert abs(len(sampled_ids) - len(all_rows) / 10) <= 1.2 * len(all_rows) ** 0.5
    assert_same_rows(sampled_rows, [row for row in all_rows if row[0] in sampled_ids])
