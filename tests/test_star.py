"""Test the star schema on a hospital dataset small enough to verify by hand."""

import pytest

from tests.support.small_hospital import make_small_tables
from tests.support.tables import at, collect_sorted, write_source
from wardstar.config import LoadConfig
from wardstar.quality.differences import star_differences
from wardstar.reports.cohorts import ConceptNameFilter, cohort_selection
from wardstar.sources import schemas
from wardstar.sources.records import Records
from wardstar.star import model
from wardstar.star.builder import StarBuilder
from wardstar.star.constraints import flag_violations
from wardstar.star.store import CheckedTable


@pytest.fixture
def star_of(spark, tmp_path):
    def build_star(tables=None, **config) -> StarBuilder:
        source = write_source(tmp_path / "source", **(tables or make_small_tables()))
        return StarBuilder(Records(spark, source), LoadConfig(**config))

    return build_star


def test_dimensions(star_of):
    star = star_of()
    assert collect_sorted(
        star.dimension(model.PATIENTS), "subject_id", "insurance", "marital_status"
    ) == [
        (1, "Medicaid", None),
        (2, "Private", "SINGLE"),
    ]
    assert collect_sorted(star.dimension(model.PROVIDERS), "careunit") == [
        ("MICU",),
        ("SICU",),
        ("discharge",),
    ]
    assert star.dimension(model.DATES).count() == 23
    paths = dict(
        collect_sorted(star.dimension(model.CONCEPTS), "CONCEPT_CD", "CONCEPT_PATH")
    )
    assert len(paths) == 8
    assert paths["2"] == "/hospital/items/2"
    assert paths["V10_9"] == "/stage_area_1/diagnoses_dimension/V10_9"
    assert paths["Weight (Lbs)"] == "/hospital/omr/Weight_(Lbs)"


@pytest.mark.parametrize(
    ("config", "results", "diagnoses"),
    [
        ({}, [(101, 4), (102, 4), (201, 2)], ["D62_10", "V10_10", "V10_9"]),
        (
            {"provider_scope": "stay", "cohort_scope": "stay"},
            [(101, 2), (102, 2), (201, 1)],
            ["D62_10", "V10_9"],
        ),
        (
            {"lookback_years": 0, "blood_keyword": "FLUID"},
            [(101, 4)],
            ["I10_10", "V10_10", "V10_9"],
        ),
    ],
)
def test_load_config_controls_loaded_facts(star_of, config, results, diagnoses):
    loads = star_of(**config).loads(model.RESULT, model.DIAGNOSIS)
    assert (
        collect_sorted(loads[model.RESULT].groupBy("ENCOUNTER_NUM").count()) == results
    )
    assert [
        row[0] for row in collect_sorted(loads[model.DIAGNOSIS], "CONCEPT_CD")
    ] == diagnoses


def test_cohort_criteria_are_configurable(star_of):
    cohort_df = cohort_selection(
        star_of(),
        required=[ConceptNameFilter("title", anywhere=True)],
        excluded=[ConceptNameFilter("Title B")],
    )
    assert collect_sorted(cohort_df) == [(1, 1, 101, at("2150-03-11 10:00"))]


def test_date_dimension_covers_all_time_columns_of_available_tables(star_of):
    years = iter(range(2100, 2200))

    def next_time_value(data_type):
        timestamp = at(f"{next(years)}-05-05")
        return timestamp.date() if data_type == schemas.DATE else timestamp

    tables = {
        table: [
            {
                name: next_time_value(columns[name])
                for name in schemas.time_columns(table)
            }
        ]
        for table, columns in (schemas.SOURCE_TABLES | schemas.OPTIONAL_TABLES).items()
    }
    assert star_of(tables).dimension(model.DATES).count() == 43


def test_earlier_vocabulary_takes_precedence_for_duplicate_code(star_of):
    tables = make_small_tables()
    tables["omr"] += [
        tables["omr"][0] | {"result_name": name} for name in ("1", None, "n" * 51)
    ]
    flagged_df = flag_violations(
        star_of(tables).dimension_candidates(model.CONCEPTS), model.CONCEPTS
    )
    assert collect_sorted(
        flagged_df.filter("reasons IS NOT NULL"), "NAME_CHAR", "reasons"
    ) == [
        (None, "concept_cd,concept_path"),
        ("1", "repeated_key"),
        ("n" * 51, "concept_cd"),
    ]


def test_all_rows_with_duplicate_primary_key_are_quarantined(spark, star_of, tmp_path):
    tables = make_small_tables()
    tables["admissions"].append(
        tables["admissions"][0] | {"admission_location": "elsewhere"}
    )
    star = star_of(tables)
    target = CheckedTable(spark, str(tmp_path / "stays"), model.ADMISSIONS)
    target.load(star.dimension_candidates(model.ADMISSIONS), "stays", star.loaded_at)
    assert collect_sorted(target.accepted(), "hadm_id") == [(102,), (201,), (202,)]
    assert (
        collect_sorted(target.quarantined(), "hadm_id", "reasons")
        == [(101, "repeated_key")] * 2
    )


def test_trusted_keys_are_validated_and_quarantine_keeps_original_rows(
    spark, star_of, tmp_path
):
    tables = make_small_tables()
    tables["inputevents"][2]["rate"] = 5e13
    star = star_of(tables)
    dates_df = star.dimension(model.DATES).filter(
        "full_date != TIMESTAMP_NTZ '2150-03-11 11:30:00'"
    )
    target = CheckedTable(spark, str(tmp_path / "facts"), model.FACTS)
    candidates = star.fact_candidates(model.TRANSFUSION)
    trusted_dimensions = {
        model.DATES: dates_df,
        model.PROVIDERS: star.dimension(model.PROVIDERS),
    }
    target.load(
        candidates, "blood", star.loaded_at, star.parents(), trusted_dimensions.get
    )

    assert target.accepted().count() == 2
    (end_reason, _), (measure_reason, original) = collect_sorted(
        target.quarantined(), "reasons", "original"
    )
    assert (end_reason, measure_reason) == ("end", "measure")
    assert '"RATE-NVAL_NUM":5.0E13' in original


def test_case_insensitive_load_matches_load_of_clean_sources(spark, tmp_path):
    clean_tables = make_small_tables()
    dirty_tables = make_small_tables()
    for tables in (clean_tables, dirty_tables):
        tables["transfers"][-1]["careunit"] = "MICU"
    dirty_tables["transfers"][0]["careunit"] = "micu "
    dirty_tables["omr"][1]["result_name"] = "WEIGHT (LBS)"
    dirty_tables["diagnoses_icd"][1]["icd_code"] = "v10  "

    def build_star(name, tables, **config):
        source = write_source(tmp_path / name, **tables)
        return StarBuilder(Records(spark, source), LoadConfig(**config))

    normalized = build_star("unified", dirty_tables, unify_spellings=True)
    changes = collect_sorted(
        star_differences(build_star("tidy", clean_tables), normalized),
        "rows_removed",
        "rows_added",
    )
    assert changes == [(0, 0)] * 8
    raw = build_star("exact", dirty_tables)
    assert collect_sorted(
        star_differences(raw, normalized, [model.CONCEPTS, model.PROVIDERS])
    ) == [
        ("concept_dimension", 9, 8, 1, 0),
        ("provider_dimension", 3, 2, 1, 0),
    ]
