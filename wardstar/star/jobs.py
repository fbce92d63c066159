"""Jobs that each build one part of the star schema from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.config import LoadConfig
from wardstar.sources.records import Records
from wardstar.star import dimensions, facts, model, views
from wardstar.star.builder import StarBuilder
from wardstar.star.store import CheckedTable
from wardstar.storage.quarantine import write_with_quarantine
from wardstar.storage.scratch import create_scratch_dir


def _materialize_dimension(
    spark: SparkSession, source_dir: str, table: model.Table
) -> DataFrame:
    """Validate and write a dimension, quarantine invalid rows and read back the valid ones."""
    builder = StarBuilder(Records(spark, source_dir))
    checked_table = CheckedTable(spark, create_scratch_dir(spark, table.name), table)
    checked_table.load(
        builder.dimension_candidates(table), table.name, builder.loaded_at
    )
    return checked_table.accepted()


def _build_fact_candidates(
    spark: SparkSession, source_dir: str, load_type: str, config: LoadConfig
) -> DataFrame:
    return facts.normalize_fact_columns(
        StarBuilder(Records(spark, source_dir), config).fact_candidates(load_type)
    )


def _register_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the session views using timestamps from all tables, and return the admissions."""
    records = Records(spark, source_dir)
    builder = StarBuilder(
        records, LoadConfig(time_columns=records.present_time_columns)
    )
    views.register_session_views(builder.dimension(model.DATES), records["admissions"])
    return records["admissions"]


def admissions_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the admission dimension: one row per stay, with source timestamps and locations."""
    return _materialize_dimension(spark, source_dir, model.ADMISSIONS)


def patients_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the patient dimension: admitted patients with attributes from their earliest stay."""
    return _materialize_dimension(spark, source_dir, model.PATIENTS)


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension: key, rebased time and calendar fields per distinct timestamp."""
    return _materialize_dimension(spark, source_dir, model.DATES)


def diagnoses_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the diagnosis dimension: the full dictionary, keyed by ICD code and version."""
    return _materialize_dimension(spark, source_dir, model.DIAGNOSES)


def provider_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the provider dimension: one row per admitting care unit, with a stable key."""
    return _materialize_dimension(spark, source_dir, model.PROVIDERS)


def blood_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the blood product dimension: all items ever ordered under a blood category."""
    return _materialize_dimension(spark, source_dir, model.BLOOD_PRODUCTS)


def concept_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the concept dimension: products, diagnoses and tests in one code and path scheme."""
    concepts = facts.normalize_fact_columns(
        _materialize_dimension(spark, source_dir, model.CONCEPTS)
    )
    return concepts.drop("update_date", "download_date", "import_date")


def dense_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless chronological keys to source timestamps, for consumers needing compact IDs."""
    return dimensions.dense_date_keys(
        StarBuilder(Records(spark, source_dir)).time_values()
    )


def admissions_rebased(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the rebased admissions view, registering it and the three role-playing date views."""
    _register_views(spark, source_dir)
    return spark.table(views.ADMISSIONS_VIEW)


def patient_flow_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count admissions, discharges and deaths per rebased day in the date views, keeping zeros."""
    admissions = _register_views(spark, source_dir)
    return views.build_patient_flow(admissions, spark.table(views.ROLE_VIEWS[0]))


def admissions_anchored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shift stays to their real years using each patient's anchor year, preserving durations."""
    records = Records(spark, source_dir)
    return views.shift_admissions_by_anchor_year(
        records["admissions"], records["patients"]
    )


def latest_result_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stay's latest test date and result count, from two years prior to discharge.

    The window starts two years before admission and ends on the discharge date.
    """
    records = Records(spark, source_dir)
    return facts.latest_result_dates(
        records["omr"], records["admissions"], records["transfers"]
    )


def transfusion_cohort_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ICD codes of transfused stays and how many other stays each adds to the cohort."""
    records = Records(spark, source_dir)
    return facts.count_stays_per_cohort_code(
        records["diagnoses_icd"], records.transfusions
    )


def result_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build facts for each stay's latest test results, per unit that ever admitted the patient."""
    return _build_fact_candidates(spark, source_dir, model.RESULT, LoadConfig())


def result_facts_own_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build facts for each stay's latest test results, using only that stay's admitting units."""
    candidates = _build_fact_candidates(
        spark, source_dir, model.RESULT, LoadConfig(provider_scope="stay")
    )
    return candidates.drop("provider_id", "start_date", "valtype_cd")


def diagnosis_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build diagnosis facts across all stays, for codes that occur on a transfused stay."""
    return _build_fact_candidates(spark, source_dir, model.DIAGNOSIS, LoadConfig())


def diagnosis_facts_transfused_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build diagnosis facts for transfused stays only."""
    candidates = _build_fact_candidates(
        spark, source_dir, model.DIAGNOSIS, LoadConfig(cohort_scope="stay")
    )
    return candidates.drop("provider_id", "start_date", "end_date", "valtype_cd")


def transfusion_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build transfusion facts with six rounded measures, quarantining rows that overflow."""
    candidates = StarBuilder(Records(spark, source_dir)).fact_candidates(
        model.TRANSFUSION
    )
    output_path = create_scratch_dir(spark, "transfusions") + "/facts"
    write_result = write_with_quarantine(
        candidates, facts.has_oversized_measure(), output_path
    )
    return facts.normalize_fact_columns(
        spark.read.schema(candidates.schema).parquet(write_result.accepted)
    )
