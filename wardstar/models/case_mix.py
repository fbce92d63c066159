"""Builds case-mix features for each stay from patient, admission and diagnosis data."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    log1p,
    pmod,
    size,
    when,
)

from wardstar.functions.text import normalize_text
from wardstar.operators.joins import lookup_join
from wardstar.sources.selections import stay_diagnoses
from wardstar.star.views import STAY_TIME_COLUMNS

CATEGORICAL_COLUMNS = ("admission_type", "admission_location", "insurance", "gender")

# One in this many patients is held out of training, along with all their stays.
HOLDOUT_MODULUS = 5

_OLDEST, _TYPICAL_AGE = 120, 60


def build_case_mix(
    admissions: DataFrame, patients: DataFrame, diagnoses_icd: DataFrame
) -> DataFrame:
    """Return each stay's IDs, timestamps, ``traits``, ``age`` and ``coding_depth``.

    ``traits`` holds the categorical values and diagnosis codes. Missing or invalid values are
    encoded as a separate category, so every stay can be scored.
    """
    codes_by_stay = (
        stay_diagnoses(diagnoses_icd)
        .groupBy("hadm_id")
        .agg(collect_list("diagnosis_cd").alias("codes"))
    )
    demographics = patients.select("subject_id", "gender", "anchor_age")
    stays = lookup_join(admissions, demographics, ["subject_id"]).join(
        codes_by_stay, "hadm_id", "left"
    )

    age = when(col("anchor_age").between(0, _OLDEST), col("anchor_age"))
    diagnosis_codes = coalesce("codes", array())
    categories = [
        concat_ws("=", lit(name), normalize_text(name)) for name in CATEGORICAL_COLUMNS
    ]
    categories.append(concat_ws("=", lit("has_age"), age.isNotNull().cast("string")))
    return stays.select(
        "hadm_id",
        "subject_id",
        *STAY_TIME_COLUMNS,
        concat(array(*categories), diagnosis_codes).alias("traits"),
        coalesce(age, lit(_TYPICAL_AGE)).cast("double").alias("age"),
        log1p(size(diagnosis_codes)).alias("coding_depth"),
    )


def is_held_out() -> Column:
    """Return whether a stay is in the holdout set. All stays of a patient fall in the same split."""
    return pmod("subject_id", lit(HOLDOUT_MODULUS)) == 0


def build_case_mix_pipeline(
    estimator: Estimator, numeric_cols: Sequence[str] = ()
) -> Pipeline:
    """Build a pipeline that fits ``estimator`` on traits, age, coding depth and ``numeric_cols``.

    Every trait in the training set gets a coefficient. Feature selection is left to the estimator's
    regularization.
    """
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="trait_flags", vocabSize=2**31 - 1
    )
    input_cols = ["trait_flags", "age", "coding_depth", *numeric_cols]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return Pipeline(stages=[vectorizer, assembler, estimator])
