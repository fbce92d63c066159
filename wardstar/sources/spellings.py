"""Canonicalization of text keys, emulating a collation that ignores case and trailing spaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from wardstar.functions.text import normalize_text
from wardstar.operators.joins import materialize_and_broadcast_if_small, lookup_join
from wardstar.sources.records import Records

# Each table's text join or grouping key in the star schema, and its lookup table, if any.
TEXT_KEY_COLUMNS = {
    "transfers": ("careunit", None),
    "omr": ("result_name", None),
    "diagnoses_icd": ("icd_code", "d_icd_diagnoses"),
}


def most_common_spelling(spelling_col: str, count_col: str) -> Column:
    """Aggregate to the most frequent spelling, breaking ties by ascending code point order."""
    return F.min(struct((-col(count_col)).alias("rarity"), spelling_col))[spelling_col]


def unify_spellings(records: Records, table: str) -> DataFrame:
    """Return a raw table with its text key rewritten to the canonical spelling.

    Uses the lookup table's spelling, or the most frequent one if there is no lookup table.
    Codes that are distinct in the lookup table remain distinct.
    """
    df, (column, lookup_table) = records[table], TEXT_KEY_COLUMNS[table]
    candidates = reference_counts = df.groupBy(column).count()
    if lookup_table:
        reference_counts = records[lookup_table].groupBy(column).count()
        candidates = candidates.join(reference_counts, column, "left_anti")

    normalized_key = normalize_text(column).alias("_folded")
    canonical_df = reference_counts.groupBy(normalized_key).agg(
        most_common_spelling(column, "count").alias("_usual")
    )
    mapping_df = lookup_join(
        candidates.select(column, normalized_key), canonical_df, ["_folded"], "inner"
    )
    corrections = materialize_and_broadcast_if_small(
        mapping_df.filter(col(column) != col("_usual"))
    )
    joined_df = df.join(corrections, column, "left")
    return joined_df.withColumn(column, coalesce("_usual", column)).select(*df.columns)
