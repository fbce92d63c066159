"""Jobs that fit and apply models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.models import demand, expected_use, matching, phenotypes, segments
from wardstar.models.case_mix import build_case_mix
from wardstar.sources.records import Records


def _load_case_mix(records: Records) -> DataFrame:
    return build_case_mix(
        records["admissions"], records["patients"], records["diagnoses_icd"]
    )


def transfusion_need_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict each stay's transfusion probability, the baseline for a unit's observed usage."""
    records = Records(spark, source)
    return expected_use.predict_transfusion_need(
        _load_case_mix(records), records.transfusions
    )


def unit_observed_expected_use(spark: SparkSession, source: str) -> DataFrame:
    """Compare each admitting unit's transfused stays with the number expected from its case mix."""
    predictions = transfusion_need_model(spark, source)
    return expected_use.compare_observed_to_expected(
        predictions, Records(spark, source)["transfers"]
    )


def red_cell_volume_model(spark: SparkSession, source: str) -> DataFrame:
    """Return actual and predicted red-cell volume per stay, to identify unusually high usage."""
    records = Records(spark, source)
    return expected_use.predict_red_cell_volume(
        _load_case_mix(records), records.red_cell_events
    )


def transfusion_matched_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compare mortality and length of stay by transfusion status, before and after matching."""
    records = Records(spark, source)
    stays = matching.compute_propensity_scores(
        _load_case_mix(records), records.transfusions
    )
    return matching.compare_outcomes(stays)


def transfusion_matched_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return the matched pairs of transfused and untransfused stays, for chart review."""
    records = Records(spark, source)
    return matching.matched_pairs(
        matching.compute_propensity_scores(
            _load_case_mix(records), records.transfusions
        )
    )


def stay_usage_segments(spark: SparkSession, source: str) -> DataFrame:
    """Group transfused stays into five segments, from a single bag to prolonged, heavy usage."""
    return segments.usage_segments(Records(spark, source).transfusions)


def diagnosis_phenotypes(spark: SparkSession, source: str) -> DataFrame:
    """Represent each stay as a mixture of learned phenotypes, a compact summary of its codes."""
    records = Records(spark, source)
    attributions = phenotypes.attribute_diagnoses(records["diagnoses_icd"])
    return phenotypes.stay_phenotype_mixtures(attributions, records["d_icd_diagnoses"])


def phenotype_profiles(spark: SparkSession, source: str) -> DataFrame:
    """List the diagnoses that make up each learned phenotype, so that a clinician can label it."""
    records = Records(spark, source)
    attributions = phenotypes.attribute_diagnoses(records["diagnoses_icd"])
    return phenotypes.phenotype_profiles(attributions, records["d_icd_diagnoses"])


def product_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each product's bags for the next twelve rebased months.

    Includes a prediction interval for inventory planning.
    """
    records = Records(spark, source)
    history = demand.monthly_demand(records.transfusions, records["inputevents"])
    forecast = demand.forecast_demand(history)
    return records["d_items"].select("itemid", "label").join(forecast, "itemid")
