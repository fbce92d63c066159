"""Clinical analysis jobs that read from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.clinical import (
    diagnoses,
    episodes,
    outcomes,
    results,
    safety,
    units,
    volumes,
)
from wardstar.config import HEMOGLOBIN
from wardstar.sources.records import Records
from wardstar.sources.selections import filter_events_by_items, filter_items_by_label


def result_values_typed(spark: SparkSession, source: str) -> DataFrame:
    """Classify each test result by value type and parse its numeric values for analysis."""
    return results.parse_result_values(Records(spark, source)["omr"])


def stay_baseline_results(spark: SparkSession, source: str) -> DataFrame:
    """Return each stay's latest numeric weight, height and pulse in the two years to admission."""
    records = Records(spark, source)
    return results.stay_baselines(records["admissions"], records["omr"])


def patient_weight_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return each patient's fitted weight at first and last measurement, to show gain or loss."""
    return results.weight_trends(Records(spark, source)["omr"])


def transfusion_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return each stay's transfusion episodes, split at gaps over six hours, with active time."""
    return episodes.transfusion_episodes(Records(spark, source).transfusions)


def massive_transfusion_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find stays with a massive transfusion: at least ten red-cell bags in 24 hours."""
    return episodes.massive_transfusion_stays(Records(spark, source).red_cell_events)


def hemoglobin_around_transfusion(spark: SparkSession, source: str) -> DataFrame:
    """Return hemoglobin before and after each red-cell transfusion, to assess need and effect."""
    records = Records(spark, source)
    readings = filter_events_by_items(
        records["chartevents"], filter_items_by_label(records["d_items"], HEMOGLOBIN)
    )
    return safety.hemoglobin_around_transfusion(records.red_cell_events, readings)


def cultures_after_transfusion(spark: SparkSession, source: str) -> DataFrame:
    """Find organisms first detected within 72 hours after transfusion, for blood safety review."""
    records = Records(spark, source)
    return safety.cultures_after_transfusion(
        records["microbiologyevents"], records.transfusions
    )


def medications_during_transfusion(spark: SparkSession, source: str) -> DataFrame:
    """Count overlaps between medication orders and transfusions, by product and medication."""
    records = Records(spark, source)
    return safety.medications_during_transfusion(
        records["pharmacy"], records.transfusions
    )


def transfusion_unit_at_start(spark: SparkSession, source: str) -> DataFrame:
    """Return the care unit at each transfusion start, which may differ from the admitting unit."""
    records = Records(spark, source)
    transfusions = records.transfusions.select(
        "orderid", "hadm_id", "itemid", "starttime"
    )
    return units.with_unit_at_start(transfusions, records["transfers"])


def transfusion_trigger_review(spark: SparkSession, source: str) -> DataFrame:
    """Count red-cell transfusions per care unit at low, borderline, high or unknown hemoglobin."""
    records = Records(spark, source)
    readings = filter_events_by_items(
        records["chartevents"], filter_items_by_label(records["d_items"], HEMOGLOBIN)
    )
    return units.trigger_review(records.red_cell_events, readings, records["transfers"])


def icu_product_use_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute bags per 100 ICU days, so that care units of different sizes can be compared."""
    records = Records(spark, source)
    return units.icu_product_use_rate(records["icustays"], records.transfusions)


def stay_outcomes_by_dose(spark: SparkSession, source: str) -> DataFrame:
    """Summarize mortality and length of stay by admission type and number of red-cell bags."""
    records = Records(spark, source)
    return outcomes.outcomes_by_dose(records["admissions"], records.red_cell_events)


def time_to_first_transfusion(spark: SparkSession, source: str) -> DataFrame:
    """Compute median, 90th percentile and mean time to first transfusion, by admission type."""
    records = Records(spark, source)
    return outcomes.time_to_first_transfusion(
        records["admissions"], records.transfusions
    )


def readmissions_after_transfusion(spark: SparkSession, source: str) -> DataFrame:
    """Find readmissions of transfused patients discharged alive, flagging those within 30 days."""
    records = Records(spark, source)
    return outcomes.readmissions(records["admissions"], records.transfusions)


def product_running_volume(spark: SparkSession, source: str) -> DataFrame:
    """Compute each product's cumulative volume by source date, overall and year to date."""
    return volumes.running_volumes(Records(spark, source).transfusions)


def volume_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find volume outliers for each product, which are mostly data entry errors."""
    return volumes.find_volume_outliers(Records(spark, source).transfusions)


def top_diagnoses_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most frequent diagnoses among the stays that received each product."""
    records = Records(spark, source)
    return diagnoses.top_diagnoses_per_product(
        records.transfusions, records["diagnoses_icd"], records["d_icd_diagnoses"]
    )


def diagnosis_transfusion_risk(spark: SparkSession, source: str) -> DataFrame:
    """Compute the relative risk of transfusion for stays with versus without each diagnosis."""
    records = Records(spark, source)
    return diagnoses.transfusion_risk(
        records["admissions"], records["diagnoses_icd"], records.transfusions
    )
