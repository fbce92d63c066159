"""Predicts each stay's transfusion probability and red-cell volume from its case mix.

Both models are linear with an elastic-net penalty. Most diagnoses don't predict blood usage, and
dividing the penalty by the square root of the training size eliminates them at any data scale.
"""

import warnings
from math import sqrt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    try_divide,
)

from wardstar.clinical.outcomes import stay_hours
from wardstar.models.case_mix import is_held_out, build_case_mix_pipeline
from wardstar.sources.selections import select_admit_transfers, mark_transfused
from wardstar.storage.scratch import materialize

# Fallback predictions, used with a warning when the training set is empty.
DEFAULT_PROBABILITY = 0.5
DEFAULT_VOLUME_ML = 300.0

# Each model's penalty, before it is divided by the square root of the number of training stays.
PROBABILITY_PENALTY = 1.2
VOLUME_PENALTY = 2.2

_SOLVER_PARAMS = {"elasticNetParam": 0.5, "maxIter": 50, "tol": 1e-4}


def _fallback_prediction(value: float) -> Column:
    warnings.warn(
        f"no stay to learn from, so every prediction is {value}", stacklevel=3
    )
    return lit(value)


def with_transfusion_probability(stays: DataFrame, is_training: Column) -> DataFrame:
    """Fit a model of ``transfused`` on the training rows and add ``probability`` to every row."""
    stays = materialize(stays.withColumn("label", col("transfused").cast("double")))
    training = stays.filter(is_training)
    training_size = training.count()
    if not training_size:
        return stays.withColumn(
            "probability", _fallback_prediction(DEFAULT_PROBABILITY)
        )

    penalty = PROBABILITY_PENALTY / sqrt(training_size)
    regression = LogisticRegression(
        family="binomial", regParam=penalty, **_SOLVER_PARAMS
    )
    model = build_case_mix_pipeline(regression).fit(training)
    probability = vector_to_array(col("probability"))[1]
    return model.transform(stays).select(
        *stays.columns, probability.alias("probability")
    )


def predict_transfusion_need(case_mix: DataFrame, transfusions: DataFrame) -> DataFrame:
    """Predict each stay's transfusion probability, excluding held-out patients from training."""
    scored = with_transfusion_probability(
        mark_transfused(case_mix, transfusions), ~is_held_out()
    )
    return scored.select(
        "hadm_id", "transfused", is_held_out().alias("held_out"), "probability"
    )


def compare_observed_to_expected(
    predictions: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Compare the observed and expected number of transfused stays per admitting unit.

    ``predictions`` is the output of :func:`predict_transfusion_need`. An absolute ``z_score`` above
    3 is unlikely to be due to chance. A stay admitted by several units counts once for each.
    """
    units = select_admit_transfers(transfers).select("hadm_id", "careunit").distinct()
    probability = col("probability")
    observed = count_if("transfused")
    expected = F.sum(probability)
    stddev = F.sqrt(F.sum(probability * (1 - probability)))
    return (
        units.join(predictions, "hadm_id")
        .groupBy("careunit")
        .agg(
            count("*").alias("stays"),
            observed.alias("observed"),
            expected.alias("expected"),
            try_divide(observed, expected).alias("ratio"),
            try_divide(observed - expected, stddev).alias("z_score"),
        )
    )


def predict_red_cell_volume(
    case_mix: DataFrame, red_cell_events: DataFrame
) -> DataFrame:
    """Return the actual and predicted volume for each stay that received red cells.

    The features are case mix, length of stay and mortality. The model is fitted on log volume, so
    it predicts a typical volume that isn't skewed by a few high-volume outliers.
    """
    actual_volumes = (
        red_cell_events.filter("totalamount > 0")
        .groupBy("hadm_id")
        .agg(F.sum("totalamount").alias("actual_ml"))
    )
    outcome_features = {
        "length": coalesce(log1p(stay_hours()), lit(0.0)),
        "length_unknown": stay_hours().isNull(),
        "died": col("deathtime").isNotNull(),
    }
    split_and_label = {"held_out": is_held_out(), "label": log("actual_ml")}
    stays = materialize(
        case_mix.join(actual_volumes, "hadm_id").withColumns(
            outcome_features | split_and_label
        )
    )
    training = stays.filter("NOT held_out")

    if training_size := training.count():
        penalty = VOLUME_PENALTY / sqrt(training_size)
        regression = LinearRegression(
            solver="l-bfgs", regParam=penalty, **_SOLVER_PARAMS
        )
        model = build_case_mix_pipeline(regression, list(outcome_features)).fit(
            training
        )
        stays = model.transform(stays)
        predicted = exp("prediction")
    else:
        predicted = _fallback_prediction(DEFAULT_VOLUME_ML)
    return stays.select(
        "hadm_id", "actual_ml", "held_out", predicted.alias("predicted_ml")
    )
