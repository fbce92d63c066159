"""Co-occurrence analysis of diagnoses and blood products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    size,
    try_divide,
)

from wardstar.functions.numbers import or_zero
from wardstar.operators.components import symmetrize_edges, connected_components
from wardstar.operators.itemsets import frequent_itemsets
from wardstar.operators.joins import lookup_join, union_all
from wardstar.operators.pairs import cooccurrences
from wardstar.sources.selections import (
    filter_to_event_stays,
    stay_diagnoses,
    distinct_stay_ids,
)
from wardstar.storage.scratch import materialize


def diagnosis_pairs(
    diagnoses_icd: DataFrame, transfusions: DataFrame, min_shared: int = 2
) -> DataFrame:
    """Return pairs of diagnoses that co-occur in transfused stays, with their lift."""
    diagnoses = materialize(
        stay_diagnoses(filter_to_event_stays(diagnoses_icd, transfusions))
    )
    num_stays = float(distinct_stay_ids(diagnoses).count())
    return cooccurrences(diagnoses, "hadm_id", "diagnosis_cd", min_shared).select(
        col("item_a").alias("diagnosis_a"),
        col("item_b").alias("diagnosis_b"),
        col("shared").alias("shared_stays"),
        col("baskets_a").alias("stays_a"),
        col("baskets_b").alias("stays_b"),
        (col("shared") * num_stays / (col("baskets_a") * 1.0 * col("baskets_b"))).alias(
            "lift"
        ),
    )


def comorbidity_clusters(
    diagnoses_icd: DataFrame, min_shared: int = 3, min_jaccard_percent: int = 10
) -> DataFrame:
    """Cluster all recorded diagnoses by connected component in the strong co-occurrence graph.

    A cluster is identified by its smallest code. A diagnosis with no edges is a singleton cluster.
    """
    diagnoses = materialize(stay_diagnoses(diagnoses_icd))
    strong_pairs = cooccurrences(
        diagnoses, "hadm_id", "diagnosis_cd", min_shared, min_jaccard_percent
    )
    edges = materialize(strong_pairs.select("item_a", "item_b"))
    degrees = symmetrize_edges(edges, "item_a", "item_b").groupBy("node").count()
    nodes = materialize(
        diagnoses.select(col("diagnosis_cd").alias("node"))
        .distinct()
        .join(connected_components(edges, "item_a", "item_b"), "node", "left")
        .join(degrees, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = nodes.groupBy("component").agg(
        F.min("node").alias("cluster_cd"), count("*").alias("cluster_size")
    )
    return lookup_join(nodes, clusters, ["component"], "inner").select(
        col("node").alias("diagnosis_cd"),
        "cluster_cd",
        "cluster_size",
        or_zero("count").alias("links"),
    )


def frequent_diagnosis_product_sets(
    diagnoses_icd: DataFrame,
    transfusions: DataFrame,
    min_support_percent: int = 1,
    min_stays: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Return the frequent itemsets of diagnoses and blood products across transfused stays."""
    products = materialize(transfusions.select("hadm_id", "itemid").distinct())
    num_stays = distinct_stay_ids(products).count()
    sources = {
        "item:": (products, "itemid"),
        "dx:": (
            stay_diagnoses(filter_to_event_stays(diagnoses_icd, products)),
            "diagnosis_cd",
        ),
    }
    basket_items = union_all(
        df.select(
            "hadm_id", concat(lit(prefix), col(code_col).cast("string")).alias("member")
        )
        for prefix, (df, code_col) in sources.items()
    )
    min_support_count = max(min_stays, (num_stays * min_support_percent + 99) // 100)
    return frequent_itemsets(
        materialize(basket_items), "hadm_id", "member", min_support_count, max_size
    ).select(
        array_join("items", "|").alias("members"),
        size("items").alias("set_size"),
        col("baskets").alias("stays"),
        try_divide("baskets", lit(num_stays)).alias("support"),
    )
