"""Jobs that run the corpus operators with our standard settings on a source directory.

The directory contains the tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text). Every job returns one row per row of ``documents``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    asc_nulls_last,
    col,
    crc32,
    explode,
    get,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
)

from wardstar.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    language_model,
    licenses,
    line_dedup,
    mixing,
    quality,
    token_counts,
    toxicity,
)
from wardstar.llm.corpus import read_table
from wardstar.llm.license_templates import FAMILY_NAMES
from wardstar.operators.scans import with_row_number

SOURCE_WEIGHTS = (5, 2, 1)
MIX_OPTIONS = {"scale": 1.5, "max_copies": 2}
EXACT_DEDUP_OPTIONS = {"keep": "largest", "ignore_case": True}
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words sampled from each document for a mix 1.5 times the size of the corpus."""
    plan_df = build_mix_plan(read_table(spark, source, "documents"))
    repeat_index = explode(sequence(lit(1), "n_rows"))
    return plan_df.withColumn("repeat", repeat_index).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "source",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    documents = read_table(spark, source, "documents")
    model = fit_toxicity_model(documents, read_table(spark, source, "labels"))
    return _select_predictions(
        toxicity.score_toxicity(documents, model), _toxicity_held_out()
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    documents = read_table(spark, source, "documents")
    is_held_out = _in_fold(3, 1)
    model = quality.train_quality(
        documents, read_table(spark, source, "labels").filter(~is_held_out)
    )
    return _select_predictions(
        quality.score_quality(documents, model), is_held_out, "margin"
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Find each document's exact duplicate group and its largest ID, ignoring ASCII case."""
    documents = read_table(spark, source, "documents")
    return exact_dedup.find_exact_duplicates(documents, **EXACT_DEDUP_OPTIONS).drop(
        "document"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Measure each document's overlap with benchmark items using 10-word windows."""
    tables = (read_table(spark, source, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on 6/7 of the corpus."""
    documents = read_table(spark, source, "documents")
    return language_model.score_documents(documents, ~_in_fold(7, 2), order=3).select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove runs of lines, of any length, that duplicate an earlier occurrence."""
    deduplicated_df = line_dedup.delete_repeated_runs(
        read_table(spark, source, "documents")
    )
    n_runs = size("runs").cast("long").alias("n_runs")
    return deduplicated_df.select("doc_id", "n_lines", "n_deleted", n_runs, "text")


def license_mentions(spark: SparkSession, source: str) -> DataFrame:
    """Detect licenses named or quoted in each document and locate common license family names."""
    family_names = [template.text for template in FAMILY_NAMES]
    family_matches = F.filter(
        "matches", lambda match: match["wording"].isin(family_names)
    )
    scanned_df = licenses.scan_licenses(read_table(spark, source, "documents"))
    return scanned_df.withColumn("base", family_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near duplicates using a Jaccard threshold of 0.75 on five-word shingles."""
    clusters_df = jaccard_join.find_near_duplicates(
        read_table(spark, source, "documents")
    )
    return clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")


def document_tokens(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 2,048-token context limit.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts_df = token_counts.count_tokens(
        read_table(spark, source, "documents"), tokenizer_path
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan the mix, cycling ``SOURCE_WEIGHTS`` over the sources in code point order, nulls last."""
    sources_df = documents.select("source").distinct()
    ranked_df = with_row_number(sources_df, [], [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    weights_df = ranked_df.select(
        "source", get(lit(list(SOURCE_WEIGHTS)), weight_index).alias("weight")
    )
    return mixing.plan_mix(documents, weights_df, **MIX_OPTIONS)


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labels that are not held out."""
    return toxicity.train_toxicity(documents, labels.filter(~_toxicity_held_out()))


def _toxicity_held_out() -> Column:
    return _in_fold(5, 0)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Test whether ``doc_id`` is in ``fold``, by CRC-32 of its digits. Null IDs are in no fold."""
    id_bytes = col("doc_id").cast("string").cast("binary")
    return (crc32(id_bytes) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored_df: DataFrame, is_held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, *extra_cols
    )
