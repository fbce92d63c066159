"""Mixes sources to target weights by pivotal dependent rounding.

A source's target gives each of its documents an expected number of copies, say 1.4. Rounding each
fraction independently would miss the target by many documents. Instead, documents are paired, and
words are transferred between their fractional shares until one is fully included or excluded. The
direction is sampled so that both expectations and their sum are preserved (Deville and Tillé,
"Unequal probability sampling without replacement through a splitting method", Biometrika 1998).

Each source is hash-partitioned into leaves of bounded size. Rounding a leaf leaves at most one
fractional document, and these are rounded together at the next level of a reduction tree.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)

from wardstar.llm import corpus
from wardstar.operators.joins import hint_if_small, union_all
from wardstar.storage.scratch import store

# A share within this many words of zero or of its full size counts as already rounded.
_ROUNDING_TOLERANCE = 1e-7


def compute_source_targets(
    source_sizes: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` word count to ``(source, source_size)`` rows.

    A budget of ``scale`` times the total size is allocated in proportion to ``weights``. Each
    target is capped at ``max_copies`` times its source's size, and the excess is redistributed
    until no target exceeds its cap.
    """
    source_weights = weights.groupBy(col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    sources = store(
        source_sizes.join(
            source_weights, col("source").eqNullSafe(col("weighted")), "left"
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .drop("weighted")
    )
    weight = col("weight")
    cap = col("source_size") * float(max_copies)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * scale - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    leaf_size: int = 512,
    fan_in: int = 1024,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``documents`` also needs a ``source`` column, and ``weights`` has ``source`` and ``weight``; see
    :func:`compute_source_targets`. The result has one row per source and ``document``, with its
    ``n_rows`` in the input, its ``size`` in words, ``source_size``, ``target`` and ``copies``.
    The last fractional document of a source is rounded to the nearest whole copy, so the source
    misses its target by at most half a document. The plan is deterministic for given rows and seed.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words get no copies. Multiple weights for one source are summed. Rows with the same source, id
    and text all count towards the sizes and get the same number of copies.
    """
    if scale < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError("need scale >= 0, max_copies >= 1 and fan_in >= 2")
    word_count = regexp_count(corpus.text(), lit(corpus.WHITESPACE_TOKEN_PATTERN)).cast(
        "long"
    )
    document_sizes = documents.select(
        "source", corpus.document_key().alias("document"), word_count.alias("size")
    )
    sampling_units = store(
        document_sizes.groupBy(*document_sizes.columns).agg(count("*").alias("n_rows"))
    )
    unit_words = col("size") * col("n_rows")
    source_sizes = sampling_units.groupBy("source").agg(
        F.sum(unit_words).alias("source_size"),
        ceil(count("*") / leaf_size).alias("leaves"),
    )
    targets = compute_source_targets(source_sizes, weights, scale, max_copies)
    n_nodes = targets.agg(F.max("leaves")).first()[0] or 1
    targets = hint_if_small(targets.withColumnRenamed("source", "targeted"))

    sampling_rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(
        0.0
    )
    sampling_hash = xxhash64("source", "document", lit(seed))
    pending = sampling_units.join(
        targets, col("source").eqNullSafe(col("targeted"))
    ).select(
        *sampling_units.columns,
        "source_size",
        "target",
        floor(sampling_rate).alias("copies"),
        sampling_hash.alias("ticket"),
        pmod(sampling_hash, col("leaves")).alias("node"),
        ((sampling_rate - floor(sampling_rate)) * unit_words).alias("share"),
    )

    is_fractional = (col("share") > _ROUNDING_TOLERANCE) & (
        col("share") < unit_words - _ROUNDING_TOLERANCE
    )
    level_results = []
    while n_nodes > 1:
        rounded = store(_round_level(pending, len(level_results)))
        level_results.append(rounded.filter(~is_fractional))
        pending = rounded.filter(is_fractional).withColumn(
            "node", floor(col("node") / fan_in)
        )
        n_nodes = -(-n_nodes // fan_in)
    level_results.append(_round_level(pending, len(level_results)))

    copies = col("copies") + (col("share") * 2 > unit_words).cast("long")
    return (
        union_all(level_results)
        .withColumn("copies", copies)
        .drop("ticket", "node", "share")
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row according to the plan, numbering its copies from 1 in ``copy``."""
    selected = store(plan.filter("copies > 0").select("source", "document", "copies"))
    joined, decision_col = corpus.join_decisions(
        documents, selected, source=col("source")
    )
    copy_numbers = sequence(lit(1), col(decision_col)["copies"])
    return joined.withColumn("copy", explode(copy_numbers)).drop(decision_col)


def pivotal_round(
    shares: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all shares but one to 0 or their size, preserving their sum and each expectation."""
    shares, pending = shares.astype(np.float64), np.arange(len(shares))
    while True:
        distance_to_bound = np.minimum(
            shares[pending], sizes[pending] - shares[pending]
        )
        pending = pending[distance_to_bound > _ROUNDING_TOLERANCE]
        if len(pending) < 2:
            return shares
        left, right = pending[:-1:2], pending[1::2]
        pair_total = shares[left] + shares[right]
        left_max = np.minimum(sizes[left], pair_total)
        left_min = pair_total - np.minimum(sizes[right], pair_total)
        left_wins = (
            rng.random(len(left)) * (left_max - left_min) < shares[left] - left_min
        )
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        shares[winner] = np.minimum(sizes[winner], pair_total)
        shares[loser] = pair_total - shares[winner]


def _round_level(pending: DataFrame, level: int) -> DataFrame:
    def round_node(units: pa.Table) -> pa.Table:
        # Sort and seed by the ``ticket`` hash, so that task retries produce the same result.
        units = units.sort_by("ticket")
        rng = np.random.default_rng([level, units["ticket"][0].as_py() % 2**64])
        unit_words = units["size"].to_numpy() * units["n_rows"].to_numpy()
        shares = pivotal_round(units["share"].to_numpy(), unit_words, rng)
        return units.drop_columns("share").append_column("share", pa.array(shares))

    return pending.groupBy("source", "node").applyInArrow(round_node, pending.schema)
