"""Compares transfused and untransfused stays using propensity score matching.

Matching adjusts only for confounders captured in the case mix. Any remaining difference is an
association, not the causal effect of transfusion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from wardstar.clinical.outcomes import stay_hours
from wardstar.models.expected_use import with_transfusion_probability
from wardstar.operators.joins import union_all
from wardstar.operators.scans import with_row_number
from wardstar.sources.selections import mark_transfused
from wardstar.storage.scratch import materialize

OUTCOMES = ("died", "stay_hours")
COVARIATES = ("probability", "age", "coding_depth")

_PROBABILITY_EPSILON = 1e-9


def compute_propensity_scores(
    case_mix: DataFrame, transfusions: DataFrame
) -> DataFrame:
    """Return each stay's outcomes and covariates, including its transfusion propensity score."""
    scored = with_transfusion_probability(
        mark_transfused(case_mix, transfusions), lit(True)
    )
    outcomes = {"died": col("deathtime").isNotNull(), "stay_hours": stay_hours()}
    output_cols = ["hadm_id", "transfused", *COVARIATES, *OUTCOMES]
    return materialize(scored.withColumns(outcomes).select(*output_cols))


def match_by_propensity(stays: DataFrame, caliper: float = 0.1) -> DataFrame:
    """Match stays 1:1 without replacement, returning ``treated`` and ``control`` structs.

    Stays are bucketed into strata that are ``caliper`` wide in log-odds. Within a stratum, each
    group is numbered in a deterministic pseudo-random order and equal row numbers are paired, so no
    distances are computed. Extra stays in the larger group are left unmatched.
    """
    epsilon = lit(_PROBABILITY_EPSILON)
    log_odds = log((col("probability") + epsilon) / (1 - col("probability") + epsilon))
    stratified = stays.withColumn("stratum", floor(log_odds / caliper))
    numbered = with_row_number(
        stratified, ["stratum", "transfused"], [xxhash64("hadm_id"), "hadm_id"], "turn"
    )
    stay = struct(*stays.columns)
    transfused = col("transfused")
    return (
        numbered.groupBy("stratum", "turn")
        .agg(
            F.max(when(transfused, stay)).alias("treated"),
            F.max(when(~transfused, stay)).alias("control"),
        )
        .filter("treated IS NOT NULL AND control IS NOT NULL")
        .select("treated", "control")
    )


def matched_pairs(stays: DataFrame, caliper: float = 0.1) -> DataFrame:
    """Flatten each :func:`match_by_propensity` pair into both stays' IDs, scores and outcomes."""
    columns = [
        col(group)[name].alias(f"{group}_{name}")
        for name in ("hadm_id", "probability", *OUTCOMES)
        for group in ("treated", "control")
    ]
    return match_by_propensity(stays, caliper).select(*columns)


def compare_outcomes(stays: DataFrame, caliper: float = 0.1) -> DataFrame:
    """Compare treated and control stays on each measure, in the ``all`` and ``matched`` samples.

    The covariate rows show how well matching worked: a standardized difference within 0.1 of
    zero is usually considered balanced.
    """
    matched = match_by_propensity(stays, caliper).select(
        inline(array("treated", "control"))
    )
    samples = union_all(
        df.withColumn("sample", lit(name))
        for name, df in (("all", stays), ("matched", matched))
    )
    measures = [
        col(name).cast("double").alias(name) for name in (*OUTCOMES, *COVARIATES)
    ]
    unpivoted = samples.unpivot(["sample", "transfused"], measures, "measure", "value")

    def summarize_group(group: str, in_group: Column) -> list[Column]:
        value = when(in_group, col("value"))
        stats = {"stays": count(value), "mean": avg(value), "variance": var_pop(value)}
        return [stat.alias(f"{group}_{stat_name}") for stat_name, stat in stats.items()]

    role = when(col("measure").isin(*OUTCOMES), "outcome").otherwise("covariate")
    difference = col("treated_mean") - col("control_mean")
    pooled_stddev = sqrt((col("treated_variance") + col("control_variance")) / 2)
    standard_error = sqrt(
        try_divide("treated_variance", col("treated_stays") - 1)
        + try_divide("control_variance", col("control_stays") - 1)
    )
    return (
        unpivoted.groupBy("sample", "measure")
        .agg(
            *summarize_group("treated", col("transfused")),
            *summarize_group("control", ~col("transfused")),
        )
        .select(
            "sample",
            "measure",
            role.alias("role"),
            "treated_stays",
            "control_stays",
            "treated_mean",
            "control_mean",
            difference.alias("difference"),
            standard_error.alias("standard_error"),
            try_divide(difference, pooled_stddev).alias("standardized_difference"),
        )
    )
