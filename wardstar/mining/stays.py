"""Diagnosis-based similarity between stays, and affinity to the transfused cohort."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col

from wardstar.operators.joins import broadcaster, hash_repartition
from wardstar.operators.similarity import find_similar_sets
from wardstar.sources.selections import mark_transfused, stay_diagnoses
from wardstar.storage.scratch import materialize, store


def similar_stays(
    diagnoses_icd: DataFrame, min_jaccard_percent: int = 70, min_diagnoses: int = 8
) -> DataFrame:
    """Return all pairs of stays whose diagnosis sets meet the Jaccard similarity threshold.

    Only stays with at least ``min_diagnoses`` diagnoses are compared.
    """
    diagnoses = stay_diagnoses(diagnoses_icd)
    similar_pairs = find_similar_sets(
        diagnoses, "hadm_id", "diagnosis_cd", min_jaccard_percent, min_diagnoses
    )
    return similar_pairs.withColumnsRenamed(
        {"basket_a": "hadm_id_a", "basket_b": "hadm_id_b", "shared": "shared_diagnoses"}
    )


def cohort_affinity(
    diagnoses_icd: DataFrame,
    transfusions: DataFrame,
    num_iterations: int = 10,
    damping: float = 0.85,
) -> DataFrame:
    """Score each stay from 0 to 1 by label propagation over the stay-diagnosis graph.

    In each iteration, a diagnosis gets the mean score of its stays. A stay's score then becomes
    ``damping`` times the mean of its diagnoses plus ``1 - damping`` times its ``transfused`` flag.

    The edges are partitioned by stay once. As long as the diagnosis scores are small enough to
    broadcast, an iteration shuffles only one partial mean per diagnosis and partition.
    """
    flagged_diagnoses = mark_transfused(stay_diagnoses(diagnoses_icd), transfusions)
    edges = (
        hash_repartition(flagged_diagnoses, "hadm_id")
        .sortWithinPartitions("hadm_id")
        .persist()
    )
    try:
        seed_score = col("transfused").cast("double")
        mean_diagnosis_score = avg("value").over(Window.partitionBy("hadm_id"))
        scored = edges.withColumn("affinity", seed_score)
        maybe_broadcast = broadcaster(_mean_affinity_by_diagnosis(scored))
        for _ in range(num_iterations):
            diagnosis_scores = maybe_broadcast(
                store(_mean_affinity_by_diagnosis(scored))
            )
            scored = edges.join(diagnosis_scores, "diagnosis_cd").withColumn(
                "affinity", (1 - damping) * seed_score + damping * mean_diagnosis_score
            )
        return materialize(
            scored.select("hadm_id", "transfused", "affinity").distinct()
        )
    finally:
        edges.unpersist()


def _mean_affinity_by_diagnosis(scored: DataFrame) -> DataFrame:
    return scored.groupBy("diagnosis_cd").agg(avg("affinity").alias("value"))
