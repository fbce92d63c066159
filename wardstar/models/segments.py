"""Cluster transfused stays by blood product usage."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
)

from wardstar.session import map_concurrently
from wardstar.storage.scratch import materialize

USAGE_FEATURES = ("events", "products", "active_days", "volume_ml")


def stay_usage(transfusions: DataFrame) -> DataFrame:
    """Count each stay's transfusions, distinct products and start days, and sum positive volumes."""
    day = col("starttime").cast("date").alias("day")
    return (
        transfusions.groupBy("hadm_id", "itemid", day)
        .agg(
            count("*").alias("events"),
            F.sum(greatest("totalamount", lit(0))).alias("ml"),
        )
        .groupBy("hadm_id")
        .agg(
            F.sum("events").alias("events"),
            count_distinct("itemid").alias("products"),
            count_distinct("day").alias("active_days"),
            F.sum("ml").alias("volume_ml"),
        )
    )


def usage_segments(
    transfusions: DataFrame, num_segments: int = 5, num_runs: int = 4
) -> DataFrame:
    """Return :func:`stay_usage` with a k-means ``segment``, numbered from lowest to highest usage.

    The features are heavy-tailed, so they are log-transformed and standardised. A single k-means
    run can converge to a poor local optimum, so the lowest-cost model of ``num_runs`` is used.
    """
    stays = materialize(stay_usage(transfusions))
    if len(stays.select(*USAGE_FEATURES).distinct().take(2)) < 2:
        return stays.withColumn("segment", lit(0))

    log_features = {f"log_{name}": log1p(name) for name in USAGE_FEATURES}
    assembler = VectorAssembler(inputCols=list(log_features), outputCol="logs")
    features_df = assembler.transform(stays.withColumns(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_segments, seed=seed, maxIter=30, tol=0.01).fit(features_df)

    models = map_concurrently(stays.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    usage_scores = [centroid.sum() for centroid in best_model.clusterCenters()]
    clusters_by_usage = sorted(range(len(usage_scores)), key=usage_scores.__getitem__)
    segment = array_position(lit(clusters_by_usage), col("prediction")) - 1
    return best_model.transform(features_df).select(
        *stays.columns, segment.cast("int").alias("segment")
    )
