"""Column-level profiles of ingested tables, for reconciliation by the data provider."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, when

from wardstar.functions.numbers import or_zero
from wardstar.operators.counts import create_literal_df, row_counts
from wardstar.operators.joins import union_all
from wardstar.sources.extracts import IngestResult

# Type families keyed by their widest type, to which values are cast losslessly for comparison.
_TYPE_FAMILIES = {
    "string": ("string",),
    "bigint": ("smallint", "int", "bigint"),
    "double": ("float", "double"),
    "timestamp_ntz": ("date", "timestamp_ntz"),
}


def _unpivot_columns(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell: column number, null flag and a value column per type family."""
    struct_exprs = []
    for index, (name, dtype) in enumerate(df.dtypes, start_index):
        casts_sql = ", ".join(
            f"CAST({f'`{name}`' if dtype in member_types else 'NULL'} AS {family}) AS as_{family}"
            for family, member_types in _TYPE_FAMILIES.items()
        )
        struct_exprs.append(
            f"struct({index} AS column_number, `{name}` IS NULL AS missing, {casts_sql})"
        )
    return df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def profile_ingested_tables(ingest_results: Mapping[str, IngestResult]) -> DataFrame:
    """Count loaded and quarantined rows, nulls, distinct values and characters per table column.

    Exact distinct counts for all columns are computed in one shuffle of partial counts per value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, result in ingest_results.items():
        unpivoted_dfs.append(_unpivot_columns(result.loaded, len(column_metadata)))
        for name, dtype in result.loaded.dtypes:
            column_info = {
                "table_name": table,
                "column_name": name,
                "is_text": dtype == "string",
            }
            column_metadata.append(
                {"column_number": len(column_metadata), **column_info}
            )

    values_df = union_all(unpivoted_dfs)
    is_null, count = col("missing"), col("count")
    metrics = {
        "loaded_rows": F.sum(count),
        "null_values": F.sum(when(is_null, count)),
        "distinct_values": count_if(~is_null),
        "characters": F.sum(length("as_string") * count),
    }
    profile_df = (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy("column_number")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    quarantined_dfs = {
        table: result.quarantined for table, result in ingest_results.items()
    }
    return (
        create_literal_df(values_df.sparkSession, column_metadata)
        .join(profile_df, "column_number", "left")
        .join(
            row_counts(quarantined_dfs, "table_name", "quarantined_rows"), "table_name"
        )
        .withColumns({name: or_zero(name) for name in metrics})
        .select(
            "table_name",
            "column_name",
            "loaded_rows",
            "quarantined_rows",
            "null_values",
            "distinct_values",
            when(col("is_text"), col("characters")).alias("characters"),
        )
    )
