"""Shared helpers for reading tables, building document keys and applying per-document decisions."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    to_json,
    translate,
    when,
    xxhash64,
)

from wardstar.operators.joins import hint_if_small
from wardstar.session import apply_defaults
from wardstar.sources.locations import locate
from wardstar.storage.scratch import store

# Matches a run of characters other than ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a source directory, or from a database given as ``catalog:<database>``."""
    return locate(apply_defaults(spark), source).read(name)


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def ascii_lower(value: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster ``lower`` for pure ASCII strings."""
    is_ascii = octet_length(value) == length(value)
    translated = translate(value, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    return when(is_ascii, lower(value)).otherwise(translated)


def document_key() -> Column:
    """Build a composite key from the document id and text hash, so ids need not be unique.

    Rows that match on both are treated as duplicates of the same document.
    """
    doc_id = col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), xxhash64(text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_decisions(
    documents: DataFrame, decisions: DataFrame, **extra_keys: Column
) -> tuple[DataFrame, str]:
    """Left join decisions on ``document`` and any extra keys, as a struct (null if unmatched).

    Returns the joined DataFrame and the struct column's name. ``decisions`` must be materialized,
    with at most one row per key. It is broadcast if small enough, which avoids shuffling the text.
    """
    join_keys = {"document": document_key(), **extra_keys}
    decision_col = unique_column_name(documents, "_decision")
    lookup = hint_if_small(decisions.select(F.struct("*").alias(decision_col)))
    conditions = [
        key.eqNullSafe(col(decision_col)[field]) for field, key in join_keys.items()
    ]
    return documents.join(lookup, conditions, "left"), decision_col


def filter_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents by ``(document, kept)`` decisions, with at most one decision per input row.

    Rows without a decision are kept. A duplicated document with both keep and drop decisions is
    deduplicated to one row, chosen by content hash so that reruns and task retries pick the same.
    """
    keep_flags = decisions.groupBy("document").agg(
        F.max("kept").alias("once"), F.min("kept").alias("always")
    )
    affected = store(keep_flags.filter(~col("always")).drop("always"))
    joined, decision_col = join_decisions(documents, affected)
    filtered = joined.filter(col(decision_col).isNull())
    if not affected.filter("once").isEmpty():
        duplicates = joined.filter(col(decision_col)["once"]).select(
            F.struct("*").alias("row")
        )
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        by_document = duplicates.groupBy(col("row")[decision_col].alias("verdict"))
        filtered = filtered.union(by_document.agg(canonical_row).select("row.*"))
    return filtered.drop(decision_col)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids by hash and materialize ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, as are null ids and ids with conflicting labels.
    """
    label_value = col(label_col).cast("double")
    sampled_labels = (
        labels.filter(label_value.isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_value).alias("label"))
        .filter(col("label").isin(0, 1))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text().alias("text"))
    return store(texts.join(broadcast(sampled_labels), "doc_id").distinct())


def frees_shuffles(operator: Callable) -> Callable:
    """Decorate an operator so Spark deletes each step's shuffle files once its result is written.

    Otherwise the files remain until the next garbage collection, and a multi-step operator needs
    disk space for all of them at once. The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(documents: DataFrame, *args, **kwargs):
        conf = documents.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return operator(documents, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    return wrapper
