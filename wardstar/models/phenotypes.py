"""Disease phenotypes learned by topic modelling, with stays as documents and diagnoses as words.

With short diagnosis lists and many phenotypes, a randomly initialised topic model merges unrelated
phenotypes. The topics and their number are therefore seeded from the diagnosis association graph,
then fitted by expectation-maximisation (EM) as in probabilistic latent semantic analysis. A
diagnosis can belong only to its linked phenotypes or to the background, which keeps the model about
as small as its input. The seed weights act as a prior, supplying half of the evidence in every
iteration. Without that prior, small phenotypes drift for hundreds of iterations.
"""

import warnings
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
    try_divide,
)

from wardstar.functions.numbers import or_zero
from wardstar.functions.text import diagnosis_code
from wardstar.models import phenotype_blocks
from wardstar.operators.components import symmetrize_edges, connected_components
from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    broadcaster,
    lookup_join,
    hash_repartition,
    union_all,
)
from wardstar.operators.pairs import cooccurrences
from wardstar.operators.scans import with_row_number
from wardstar.sources.selections import stay_diagnoses, distinct_stay_ids
from wardstar.storage.scratch import materialize, store

# The fallback phenotype for otherwise unexplained diagnoses, and its initial association strength.
BACKGROUND = "background"
BACKGROUND_STRENGTH = 0.1

# Two diagnoses are associated if they meet all three thresholds.
MIN_SHARED_STAYS = 5
MIN_JACCARD_PERCENT = 5
MIN_LIFT = 3

# A model with more (diagnosis, phenotype) pairs than this is joined instead of broadcast.
MAX_BROADCAST_MEMBERS = 500_000


def _seed_memberships(diagnoses: DataFrame) -> DataFrame:
    """Return the candidate phenotypes for each diagnosis, with an initial ``weight``.

    Clustering on only the strongest edge of each diagnosis stops clusters from chaining together.
    """
    stay_count = distinct_stay_ids(diagnoses).count()
    shared_count = col("shared")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    associations = (
        cooccurrences(
            diagnoses, "hadm_id", "diagnosis_cd", MIN_SHARED_STAYS, MIN_JACCARD_PERCENT
        )
        .filter(shared_count / count_a * stay_count >= MIN_LIFT * count_b)
        .withColumn("strength", shared_count / (count_a + count_b - shared_count))
    )
    edges = materialize(symmetrize_edges(associations, "item_a", "item_b", "strength"))
    strongest_neighbour = F.max(struct("strength", "neighbour"))["neighbour"].alias(
        "neighbour"
    )
    components = connected_components(
        edges.groupBy("node").agg(strongest_neighbour), "node", "neighbour"
    )
    return (
        lookup_join(
            edges, components.toDF("neighbour", "phenotype"), ["neighbour"], "inner"
        )
        .groupBy(col("node").alias("diagnosis_cd"), "phenotype")
        .agg(F.sum("strength").alias("weight"))
    )


def attribute_diagnoses(
    diagnoses_icd: DataFrame, tolerance: float = 0.01, max_iterations: int = 100
) -> DataFrame:
    """Distribute each diagnosis of each stay across its candidate phenotypes, as ``weight``.

    A phenotype is identified by one of its diagnosis codes. Fitting converges when an iteration
    changes no stay's share of any phenotype by more than ``tolerance``. Otherwise it stops with a
    warning after ``max_iterations``.
    """
    diagnoses = store(stay_diagnoses(diagnoses_icd))
    background_cols = {"phenotype": lit(BACKGROUND), "weight": lit(BACKGROUND_STRENGTH)}
    background_members = (
        diagnoses.select("diagnosis_cd").distinct().withColumns(background_cols)
    )
    members = store(union_all([_seed_memberships(diagnoses), background_members]))
    fit = (
        phenotype_blocks.fit
        if 0 < members.count() <= MAX_BROADCAST_MEMBERS
        else _fit_by_joins
    )
    attributions, converged = fit(diagnoses, members, tolerance, max_iterations)
    if not converged:
        warnings.warn(
            f"the phenotypes still move after {max_iterations} steps", stacklevel=2
        )
    return attributions


def _fit_by_joins(
    diagnoses: DataFrame, members: DataFrame, tolerance: float, max_iterations: int
) -> tuple[DataFrame, bool]:
    """Fit a model of any size using joins. Equivalent to :func:`phenotype_blocks.fit`."""
    initial_weights = diagnoses.join(members, "diagnosis_cd").withColumn(
        "weight", _normalized_weight()
    )
    attributions = store(initial_weights.withColumn("seed", col("weight")))

    maybe_broadcast = broadcaster(_compute_profiles(attributions))
    for _ in range(max_iterations):
        updated = store(update_weights(attributions, maybe_broadcast))
        if (updated.agg(F.max("moved")).first()[0] or 0) <= tolerance:
            return attributions, True
        attributions = updated.drop("moved")
    return attributions, False


def update_weights(
    attributions: DataFrame,
    maybe_broadcast: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run one EM iteration, adding ``moved``, the absolute change in the stay's phenotype share."""
    stay_window = Window.partitionBy("hadm_id")
    stay_phenotype_window = Window.partitionBy("hadm_id", "phenotype")
    # Weight a phenotype by the evidence from the stay's other diagnoses plus its overall prevalence.
    other_evidence = greatest(
        F.sum("evidence").over(stay_phenotype_window) - col("evidence"), lit(0.0)
    )
    share_delta = F.sum(col("weight") - col("before")).over(
        stay_phenotype_window
    ) / F.sum("weight").over(stay_window)
    df = attributions.withColumn("evidence", (col("weight") + col("seed")) / 2)
    df = df.join(
        maybe_broadcast(_compute_profiles(df, "evidence")),
        ["diagnosis_cd", "phenotype"],
    )
    return (
        hash_repartition(df.withColumnRenamed("weight", "before"), "hadm_id")
        .withColumn("weight", col("typicality") * (other_evidence + col("prevalence")))
        .withColumn("weight", _normalized_weight())
        .select(*attributions.columns, F.abs(share_delta).alias("moved"))
    )


def _normalized_weight() -> Column:
    return col("weight") / F.sum("weight").over(
        Window.partitionBy("hadm_id", "diagnosis_cd")
    )


def _compute_profiles(attributions: DataFrame, weight_col: str = "weight") -> DataFrame:
    """Compute the expected number of ``stays`` per phenotype and diagnosis.

    ``typicality`` is the diagnosis's share of the phenotype's total weight, and ``prevalence`` is
    the phenotype's share of all diagnoses.
    """
    members = attributions.groupBy("phenotype", "diagnosis_cd").agg(
        F.sum(weight_col).alias("stays")
    )
    phenotype_sizes = members.groupBy("phenotype").agg(F.sum("stays").alias("size"))
    return lookup_join(members, phenotype_sizes, ["phenotype"], "inner").select(
        *members.columns,
        or_zero(try_divide("stays", "size")).alias("typicality"),
        (col("size") / members.agg(F.sum("stays")).scalar()).alias("prevalence"),
    )


def phenotype_profiles(
    attributions: DataFrame, d_icd_diagnoses: DataFrame
) -> DataFrame:
    """Return each phenotype's diagnoses and titles, ranked by descending typicality in ``place``."""
    titles = d_icd_diagnoses.select(
        diagnosis_code().alias("diagnosis_cd"),
        col("long_title").alias("diagnosis_name"),
    )
    rank_order = [F.round("stays", 6).desc(), "diagnosis_cd"]
    return (
        with_row_number(
            _compute_profiles(attributions), ["phenotype"], rank_order, "place"
        )
        .join(titles, "diagnosis_cd", "left")
        .select(
            "phenotype",
            "place",
            "diagnosis_cd",
            "diagnosis_name",
            "stays",
            "typicality",
        )
    )


def stay_phenotype_mixtures(
    attributions: DataFrame, d_icd_diagnoses: DataFrame, names_per_label: int = 3
) -> DataFrame:
    """Return each stay's phenotypes, labelled by their top diagnoses, with shares that sum to 1."""
    ranked_name = struct(
        "place", coalesce("diagnosis_name", "diagnosis_cd").alias("name")
    )
    labels = (
        phenotype_profiles(attributions, d_icd_diagnoses)
        .filter(col("place") <= names_per_label)
        .groupBy("phenotype")
        .agg(
            array_join(sort_array(collect_list(ranked_name))["name"], "; ").alias(
                "label"
            )
        )
    )
    share = col("diagnoses") / F.sum("diagnoses").over(Window.partitionBy("hadm_id"))
    return (
        attributions.repartition("hadm_id")
        .groupBy("hadm_id", "phenotype")
        .agg(F.sum("weight").alias("diagnoses"))
        .withColumn("share", share)
        .join(materialize_and_broadcast_if_small(labels), "phenotype")
        .select("hadm_id", "phenotype", "label", "diagnoses", "share")
    )
