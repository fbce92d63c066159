"""Evaluate the models on held-out rows and on synthetic data with known ground truth."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, size

from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    at,
    create_source_df,
)
from wardstar.models import demand, expected_use, jobs, matching, phenotypes
from wardstar.models.case_mix import build_case_mix, is_held_out
from wardstar.models.segments import USAGE_FEATURES
from wardstar.plain_sql import inline_dependencies
from wardstar.sources.records import Records


def area_under_curve(labels, scores) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def test_transfusion_need_auc_and_calibration_on_held_out_stays(spark, sample_data):
    scored = jobs.transfusion_need_model(spark, str(sample_data / "sf0.1")).toPandas()
    holdout = scored[scored.held_out]
    assert area_under_curve(holdout.transfused, holdout.probability) >= 0.75
    assert holdout.probability.mean() == pytest.approx(
        holdout.transfused.mean(), abs=0.03
    )


def test_red_cell_volume_beats_median_baseline_on_held_out_stays(spark, sample_data):
    scored = jobs.red_cell_volume_model(spark, str(sample_data / "sf0.1")).toPandas()
    holdout = scored[scored.held_out]
    median = scored[~scored.held_out].actual_ml.median()
    assert holdout.predicted_ml.rank().corr(holdout.actual_ml.rank()) >= 0.2
    errors = [
        (holdout.actual_ml - pred).abs().mean()
        for pred in (holdout.predicted_ml, median)
    ]
    assert errors[0] <= errors[1]


def test_transfusion_need_labels_and_scores_all_edge_case_stays(spark, awkward_source):
    scored_df = jobs.transfusion_need_model(spark, awkward_source)
    sql = """-- needs: transfused_stays
        SELECT hadm_id, hadm_id IN (FROM transfused_stays) transfused, subject_id % 5 = 0 held_out
        FROM admissions
    """
    assert_matches_sql(
        scored_df.drop("probability"), awkward_source, inline_dependencies(sql)
    )
    assert scored_df.toPandas().probability.between(0, 1).all()


def test_volume_is_predicted_for_all_edge_case_stays_with_red_cells(
    spark, awkward_source
):
    scored_df = jobs.red_cell_volume_model(spark, awkward_source)
    sql = """-- needs: red_cell_events
        SELECT hadm_id, sum(totalamount) AS actual_ml, a.subject_id % 5 = 0 AS held_out
        FROM admissions AS a JOIN red_cell_events USING (hadm_id) WHERE totalamount > 0 GROUP BY ALL
    """
    assert_matches_sql(
        scored_df.drop("predicted_ml"), awkward_source, inline_dependencies(sql)
    )
    predicted = scored_df.toPandas().predicted_ml
    assert (predicted > 0).all() and np.isfinite(predicted).all()


def test_segment_features_match_sql_for_edge_case_stays(spark, awkward_source):
    sql = """-- needs: transfusions
        SELECT
            hadm_id, count(*) AS events, count(DISTINCT itemid) AS products,
            count(DISTINCT starttime::DATE) AS active_days,
            coalesce(sum(totalamount) FILTER (totalamount > 0), 0) AS volume_ml
        FROM transfusions GROUP BY ALL
    """
    stays_df = jobs.stay_usage_segments(spark, awkward_source)
    assert_matches_sql(
        stays_df.drop("segment"), awkward_source, inline_dependencies(sql)
    )


@pytest.fixture(scope="module")
def confounded(spark):
    """Generate stays where a diagnosis causes transfusion and death, with no treatment effect."""
    rng = random.Random(1)
    stays, diagnoses, transfusions = [], [], []
    for stay_id in range(4000):
        ids = {"subject_id": stay_id, "hadm_id": stay_id}
        is_severe = rng.random() < 0.3
        died = rng.random() < (0.4 if is_severe else 0.02)
        stays.append(ids | {"deathtime": at("2150-01-01") if died else None})
        diagnoses.append(
            ids | {"icd_code": "GRAVE" if is_severe else "MILD", "icd_version": 9}
        )
        transfusions += [ids] * (rng.random() < (0.6 if is_severe else 0.1))
    tables = {"admissions": stays, "patients": [], "diagnoses_icd": diagnoses}
    case_mix_df = build_case_mix(
        *(create_source_df(spark, table, rows) for table, rows in tables.items())
    )
    return case_mix_df, create_source_df(spark, "inputevents", transfusions)


def test_held_out_labels_do_not_leak_into_training(confounded):
    case_mix_df, transfusions_df = confounded
    with_labels, without_labels = (
        expected_use.predict_transfusion_need(case_mix_df, df)
        .orderBy("hadm_id")
        .toPandas()
        .probability
        for df in (transfusions_df, transfusions_df.where(~is_held_out()))
    )
    assert np.allclose(with_labels, without_labels, atol=1e-6)


def test_rare_code_in_large_vocabulary_affects_score(spark):
    train_df = spark.range(840).selectExpr(
        "id < 8 AS transfused",
        "60D AS age",
        "1D AS coding_depth",
        """concat(
            transform(sequence(0, 249), n -> string(n * 84 + (id + n * (id DIV 84)) % 84)),
            IF(id < 8, array('rare'), array())
        ) AS traits""",
    )
    test_df = train_df.limit(1).withColumn(
        "traits", explode(lit([["rare"], ["unknown"]]))
    )
    scored_df = expected_use.with_transfusion_probability(
        train_df.union(test_df), size("traits") > 1
    )
    scores = {
        row.traits[0]: row.probability
        for row in scored_df.where("size(traits) = 1").collect()
    }
    assert scores["rare"] > 2 * scores["unknown"]


def test_model_warns_on_empty_training_set(confounded):
    stays_df = confounded[0].limit(1).withColumn("transfused", lit(True))
    with pytest.warns(UserWarning, match="no stay to learn from"):
        expected_use.with_transfusion_probability(stays_df, lit(False))


def test_observed_to_expected_ratio_is_elevated_only_for_overusing_unit(spark):
    stays_df = spark.range(400).selectExpr(
        "id AS hadm_id",
        "id AS subject_id",
        "'admit' AS eventtype",
        "IF(id < 200, 'sicker', NULL) AS careunit",
        "IF(id < 200, 0.5D, 0.1D) AS probability",
        "id BETWEEN 100 AND 239 AS transfused",
    )
    scored_df = stays_df.select("hadm_id", "transfused", "probability")
    assert_same_rows(
        expected_use.compare_observed_to_expected(
            scored_df, stays_df.union(stays_df)
        ).collect(),
        [
            (None, 200, 40, 20.0, 2.0, 20 / 18**0.5),
            ("sicker", 200, 100, 100.0, 1.0, 0.0),
        ],
    )


def test_propensity_matching_removes_confounding_bias(confounded):
    stays_df = matching.compute_propensity_scores(*confounded)
    mortality_rows = (
        matching.compare_outcomes(stays_df).where("measure = 'died'").collect()
    )
    differences = {row["sample"]: row.difference for row in mortality_rows}
    assert differences["all"] > 0.15
    assert abs(differences["matched"]) < 0.05

    pairs = matching.matched_pairs(stays_df).toPandas()
    assert (
        len({*pairs.treated_hadm_id, *pairs.control_hadm_id}) == 2 * len(pairs) > 1000
    )
    assert (pairs.treated_probability - pairs.control_probability).abs().max() < 0.025


def test_segments_explain_most_of_the_variance(spark, sample_data):
    stays = jobs.stay_usage_segments(spark, str(sample_data / "sf0.01")).toPandas()
    features = np.log1p(stays[list(USAGE_FEATURES)])
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(stays.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.35 * (features**2).sum().sum()
    assert stays.groupby(list(USAGE_FEATURES)).segment.nunique().max() == 1
    intensity = features.sum(axis=1).groupby(stays.segment).mean()
    assert list(intensity.sort_values().index) == [0, 1, 2, 3, 4]


def test_synthetic_phenotypes_are_recovered(spark):
    rng = random.Random(2)
    patterns = [[f"{letter}{n}" for n in range(5)] for letter in "ABCDEFGH"]
    rows = [{"hadm_id": -1, "icd_code": None, "icd_version": 9}]
    for stay in range(800):
        codes = rng.sample(patterns[stay // 100], 4) + [f"noise{rng.randrange(300)}"]
        rows += [
            {"hadm_id": stay, "icd_code": code, "icd_version": 9} for code in codes * 2
        ]
    attributed_df = phenotypes.attribute_diagnoses(
        create_source_df(spark, "diagnoses_icd", rows)
    )
    assert (
        phenotypes.update_weights(attributed_df).agg(F.max("moved")).first()[0] <= 0.01
    )
    dictionary_df = create_source_df(spark, "d_icd_diagnoses", [])
    mixtures = phenotypes.stay_phenotype_mixtures(
        attributed_df, dictionary_df
    ).toPandas()

    totals = mixtures.groupby("hadm_id").share.sum()
    assert len(totals) == 800 and np.allclose(totals, 1)
    true_labels = mixtures.hadm_id.map(lambda stay: "ABCDEFGH"[stay // 100])
    assert mixtures.share[mixtures.phenotype.str[0] == true_labels].sum() / 800 > 0.75
    assert (
        mixtures.share[mixtures.phenotype == phenotypes.BACKGROUND].sum() / 800 >= 0.2
    )
    assert mixtures.phenotype.nunique() == len(patterns) + 1

    profiles = phenotypes.phenotype_profiles(attributed_df, dictionary_df).toPandas()
    learned = profiles[profiles.phenotype != phenotypes.BACKGROUND].groupby("phenotype")
    learned_patterns = sorted(
        sorted(codes.str[:2]) for _, codes in learned.diagnosis_cd
    )
    assert learned_patterns == patterns
    assert np.allclose(learned.typicality.sum(), 1)


def test_block_fit_and_join_fit_produce_same_weights(spark):
    rng = random.Random(4)
    rows = [
        (stay, code) for stay in [None, *range(60)] for code in rng.sample("abcdef", 3)
    ]
    diagnoses_df = spark.createDataFrame(rows, "hadm_id long, diagnosis_cd string")
    patterns = {"a": "abc", "d": "cde", phenotypes.BACKGROUND: "abcdef"}
    members_df = spark.createDataFrame(
        [
            (code, name, rng.uniform(0.1, 1))
            for name, codes in patterns.items()
            for code in codes
        ],
        "diagnosis_cd string, phenotype string, weight double",
    )

    def collect_weights(fit_result) -> dict:
        weight_rows = fit_result[0].collect()
        assert not fit_result[1]
        return {
            (row.hadm_id, row.diagnosis_cd, row.phenotype): row.weight
            for row in weight_rows
        }

    block_fit = phenotypes.phenotype_blocks.fit(
        diagnoses_df, members_df, 0, 2, block_rows=70
    )
    join_fit = phenotypes._fit_by_joins(diagnoses_df, members_df, 0, 2)
    assert collect_weights(block_fit) == pytest.approx(
        collect_weights(join_fit), rel=1e-9
    )


def test_demand_forecast_captures_seasonality_in_held_out_year(spark):
    rng = random.Random(3)
    true_means = {
        month: 200 * (1 + 0.4 * math.cos(month * math.pi / 6)) for month in range(60)
    }
    bags = {month: round(rng.gauss(mean, 10)) for month, mean in true_means.items()}
    history = [(1, 2011 * 12 + m, bags[m], 300.0 * bags[m], 1.0) for m in range(48)]
    schema = "itemid long, month int, bags long, volume_ml double, coverage double"
    forecast = demand.forecast_demand(spark.createDataFrame(history, schema))
    forecast = forecast.orderBy("months_ahead").toPandas()

    actual = np.array([bags[month] for month in range(48, 60)])
    assert forecast.month_start[0] == date(2015, 1, 1)
    assert (
        np.abs(forecast.forecast_bags - actual).mean()
        < 0.4 * np.abs(200 - actual).mean()
    )
    assert ((forecast.low_bags <= actual) & (actual <= forecast.high_bags)).sum() >= 8
    assert np.allclose(forecast.forecast_ml, 300 * forecast.forecast_bags)


def test_duplicates_and_partial_year_coverage_do_not_bias_demand(spark):
    starts = [
        at(f"{year}-{month:02}-15")
        for year in range(2125, 2180)
        for month in range(1, 13)
    ]
    orders = [
        {
            "itemid": 1,
            "hadm_id": 1,
            "orderid": order_id,
            "starttime": start,
            "totalamount": 999.0,
        }
        for order_id, start in enumerate(starts)
    ]
    corrections = [
        order
        | {"storetime": order["starttime"] + timedelta(days=1), "totalamount": 300.0}
        for order in orders
    ]
    events_df = create_source_df(
        spark, "inputevents", [*orders, *corrections, orders[0] | {"starttime": None}]
    )
    forecast_df = demand.forecast_demand(
        demand.monthly_demand(events_df, events_df), horizon=2
    )
    rounded_df = forecast_df.select(
        F.round("forecast_bags", 6), F.round("forecast_ml", 3)
    )
    assert [tuple(row) for row in rounded_df.collect()] == [(25.0, 7500.0)] * 2


def test_more_bags_per_stay_in_partially_covered_year_raise_forecast(spark):
    starts = [
        at(f"{year}-{month:02}-15")
        for year in range(2125, 2190)
        for month in range(1, 13)
    ]
    orders = [
        {"itemid": 1, "hadm_id": stay, "orderid": order_id, "starttime": start}
        for stay, start in enumerate(starts)
        for order_id in range(3 if start.year >= 2175 else 1)
    ]
    events_df = create_source_df(spark, "inputevents", orders)
    forecast = demand.forecast_demand(
        demand.monthly_demand(events_df, events_df), horizon=1
    ).first()
    assert forecast.forecast_bags == pytest.approx(75, rel=0.01)
    assert forecast.low_bags < forecast.forecast_bags < forecast.high_bags


def test_forecast_beats_seasonal_naive_baseline_in_backtest(spark, sample_data):
    records = Records(spark, str(sample_data / "sf0.1"))
    history_df = demand.monthly_demand(records.transfusions, records["inputevents"])
    bags = {
        (row.itemid, row.month): row.bags
        for row in history_df.where("coverage = 1").collect()
    }
    cutoff = max(month for _, month in bags) - 12
    errors = [
        [
            abs(pred - bags[row.itemid, month])
            for pred in (row.forecast_bags, prior_year_bags)
        ]
        for row in demand.forecast_demand(
            history_df.where(col("month") <= cutoff)
        ).collect()
        for month in [cutoff + row.months_ahead]
        for prior_year_bags in [bags[row.itemid, month - 12]]
    ]
    forecast_mae, seasonal_naive_mae = np.mean(errors, axis=0)
    assert forecast_mae < seasonal_naive_mae
