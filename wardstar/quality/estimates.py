"""Approximate data profiling with mergeable sketches. Only sketches are shuffled, never rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from wardstar.config import Rebasing
from wardstar.functions import times
from wardstar.functions.numbers import or_zero
from wardstar.functions.text import diagnosis_code
from wardstar.operators.joins import union_all

# 2^14 HyperLogLog registers give a standard error below 1%, and small sets are counted exactly.
HLL_LOG2_REGISTERS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def _explode_with_total_group(group_col: str) -> Column:
    """Explode each row into its own group and a null group representing the rollup total."""
    return explode(array(group_col, lit(None)))


def patients_per_concept(
    events_df: DataFrame, diagnoses_df: DataFrame, omr_df: DataFrame
) -> DataFrame:
    """Estimate distinct patients per concept code, with vocabulary totals under a null code."""
    vocabularies = {
        "item": (events_df, col("itemid").cast("string")),
        "diagnosis": (diagnoses_df, diagnosis_code()),
        "result": (omr_df, col("result_name")),
    }
    patient_concepts_df = union_all(
        df.select(lit(name).alias("vocabulary"), code.alias("concept_cd"), "subject_id")
        for name, (df, code) in vocabularies.items()
    )
    return (
        patient_concepts_df.filter("concept_cd IS NOT NULL")
        .groupBy("vocabulary", "concept_cd")
        .agg(hll_sketch_agg("subject_id", HLL_LOG2_REGISTERS).alias("sketch"))
        .withColumn("concept_cd", _explode_with_total_group("concept_cd"))
        .groupBy("vocabulary", "concept_cd")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"))
    )


def date_dimension_size(df: DataFrame, rebasing: Rebasing = Rebasing()) -> DataFrame:
    """Estimate the number of distinct ``full_date`` values per rebased year and overall."""
    yearly_df = df.groupBy(
        times.rebased_year("full_date", rebasing).alias("shana")
    ).agg(
        count("*").alias("values"),
        hll_sketch_agg(times.to_seconds("full_date"), HLL_LOG2_REGISTERS).alias(
            "sketch"
        ),
    )
    totals = [
        or_zero(F.sum("values")).alias("source_values"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("estimated_rows"),
    ]
    return union_all([yearly_df.groupBy("shana").agg(*totals), yearly_df.agg(*totals)])


def amount_quantiles(
    events_df: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return the count and approximate percentiles of non-null amounts for each item."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("amount", probabilities, QUANTILE_ACCURACY)
    return (
        events_df.filter("amount IS NOT NULL")
        .groupBy("itemid")
        .agg(
            count("*").alias("amounts"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
