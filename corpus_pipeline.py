"""Turns raw documents into a training mix: filter, deduplicate twice, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=<shared directory> corpus_pipeline.py SOURCE TARGET

``SOURCE`` contains the tables ``documents``, ``labels`` and ``benchmark``. Each stage reads the
previous stage's full output. The four filter stages leave retained rows unchanged, including any
extra columns. Null texts are treated as empty, so deduplication keeps one and mixing then drops it.
IDs may be null or duplicated, and every stage accepts an empty table.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from wardstar.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    jobs,
    mixing,
    toxicity,
)
from wardstar.llm.corpus import read_table
from wardstar.session import build_session
from wardstar.storage.scratch import store, stored_briefly


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents scoring >= 0.5."""
    model = jobs.fit_toxicity_model(docs, read_table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_exact_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping one row with the largest ID per group."""
    return exact_dedup.drop_exact_duplicates(docs, **jobs.EXACT_DEDUP_OPTIONS)


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop entire documents that overlap the benchmark, since an answer may follow the match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, source_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Resample to the source weights, using each document at most twice (numbered by ``copy``)."""
    return mixing.apply_mix(docs, jobs.build_mix_plan(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in order, materializing each stage's output as Parquet.

    Each intermediate output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_table(spark, source_dir, "documents")
    cleanup_stack = ExitStack()
    *filter_stages, (_, last_stage) = STAGES
    for _, stage in filter_stages:
        with cleanup_stack.pop_all():
            docs = cleanup_stack.enter_context(
                stored_briefly(stage(spark, docs, source_dir))
            )
    with cleanup_stack:
        return store(last_stage(spark, docs, source_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of the input tables")
    parser.add_argument("target", help="a new folder for the mix, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.target)
