"""Jobs that mine diagnosis patterns from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.mining import comorbidity, stays
from wardstar.sources.records import Records


def diagnosis_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of diagnoses that repeatedly co-occur in transfused stays, with their lift."""
    records = Records(spark, source)
    return comorbidity.diagnosis_pairs(records["diagnoses_icd"], records.transfusions)


def comorbidity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster diagnoses that are connected, directly or transitively, by frequent co-occurrence."""
    return comorbidity.comorbidity_clusters(Records(spark, source)["diagnoses_icd"])


def frequent_diagnosis_product_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find itemsets of up to four diagnoses and products in at least 1% of transfused stays."""
    records = Records(spark, source)
    diagnoses = records["diagnoses_icd"]
    return comorbidity.frequent_diagnosis_product_sets(diagnoses, records.transfusions)


def similar_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of stays with near-identical diagnoses: comparable cases or copied coding."""
    return stays.similar_stays(Records(spark, source)["diagnoses_icd"])


def cohort_affinity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each stay's affinity to the transfused cohort from 0 to 1, based on its diagnoses."""
    records = Records(spark, source)
    return stays.cohort_affinity(records["diagnoses_icd"], records.transfusions)
