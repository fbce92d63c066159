"""Pre-load checks of primary keys, foreign keys, domains and key spellings in the raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from wardstar.functions.numbers import or_zero
from wardstar.functions.text import diagnosis_code, normalize_text
from wardstar.operators.counts import create_literal_df
from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    lookup_join,
    union_all,
)
from wardstar.session import map_concurrently
from wardstar.sources.schemas import SOURCE_TABLES
from wardstar.sources.spellings import most_common_spelling
from wardstar.star import model
from wardstar.star.constraints import is_outside_domain
from wardstar.star.dimensions import STAY_ATTRIBUTES
from wardstar.star.facts import MEASURE_SOURCES

Tables = Mapping[str, DataFrame]

# The expected primary key of each source table.
EXPECTED_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "d_items": ("itemid",),
    "d_icd_diagnoses": ("icd_code", "icd_version"),
    "transfers": ("transfer_id",),
    "inputevents": ("orderid",),
    "diagnoses_icd": ("hadm_id", "icd_code", "icd_version"),
    "omr": ("subject_id", "chartdate", "result_name"),
}

# Parent table keys, which child tables reference through columns of the same name.
PARENT_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "d_items": ("itemid",),
    "icustays": ("stay_id",),
    "d_icd_diagnoses": ("icd_code", "icd_version"),
}

# String columns that the load uses as join or grouping keys.
TEXT_KEYS = {
    "transfers": ("eventtype", "careunit"),
    "omr": ("result_name",),
    "diagnoses_icd": ("icd_code",),
}


def _get_fields(table: model.Table, *columns: str) -> dict[str, model.Field]:
    return {column: table[column] for column in columns}


# Maps each constrained source column to the warehouse field that defines its domain.
TARGET_FIELDS = {
    "admissions": _get_fields(
        model.ADMISSIONS, "admission_location", "discharge_location"
    )
    | _get_fields(model.PATIENTS, *STAY_ATTRIBUTES),
    "patients": _get_fields(
        model.PATIENTS, "gender", "anchor_age", "anchor_year", "anchor_year_group"
    ),
    "d_items": _get_fields(
        model.BLOOD_PRODUCTS,
        "abbreviation",
        "linksto",
        "category",
        "unitname",
        "param_type",
    ),
    "transfers": _get_fields(model.PROVIDERS, "eventtype", "careunit"),
    "d_icd_diagnoses": {
        "icd_code": model.DIAGNOSES["diagnosis_cd"],
        "long_title": model.DIAGNOSES["diagnosis_name"],
    },
    "omr": {
        "result_name": model.CONCEPTS["CONCEPT_CD"],
        "result_value": model.FACTS["TVAL_CHAR"],
    },
    "inputevents": {"ordercategoryname": model.FACTS["TVAL_CHAR"]}
    | {source: model.FACTS[measure] for measure, source in MEASURE_SOURCES.items()},
}


def find_key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Find keys that are duplicated or contain nulls, with their total and distinct row counts.

    Counts on the key columns first, then compares full rows only for the violating keys.
    Both steps use partial aggregation, so a heavily skewed key is not a bottleneck.
    """
    key_strings = [
        coalesce(col(column).cast("string"), lit("<null>")) for column in key_cols
    ]
    has_null = greatest(lit(False), *(col(column).isNull() for column in key_cols))
    # Wrap the key in a struct to make the join null-safe.
    key_struct = struct(*key_cols).alias("_key")
    key_counts_df = df.groupBy(*key_cols).count().filter((col("count") > 1) | has_null)
    invalid_keys_df = materialize_and_broadcast_if_small(
        key_counts_df.select(key_struct)
    )
    return (
        df.select("*", key_struct)
        .join(invalid_keys_df, "_key", "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(*key_cols)
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows"))
        .select(
            concat_ws("|", *key_strings).alias("key_text"),
            "row_count",
            "distinct_rows",
            has_null.alias("has_null"),
        )
    )


def check_primary_keys(
    tables: Tables, keys: Mapping[str, Sequence[str]] = EXPECTED_KEYS
) -> DataFrame:
    """Run :func:`find_key_violations` on each table in ``keys`` and union the results."""
    spark = next(iter(tables.values())).sparkSession
    violation_dfs = map_concurrently(
        spark, lambda name: find_key_violations(tables[name], keys[name]), keys
    )
    return union_all(
        violation_dfs[name].select(lit(name).alias("table_name"), "*") for name in keys
    )


@dataclass(frozen=True)
class Relationship:
    """A parent table and the child tables that reference its key by the same column names."""

    parent: str
    key: tuple[str, ...]
    children: tuple[str, ...]


def declared_relationships() -> list[Relationship]:
    def find_child_tables(parent: str, key: tuple[str, ...]) -> tuple[str, ...]:
        other_tables = {
            name: columns for name, columns in SOURCE_TABLES.items() if name != parent
        }
        return tuple(
            name for name, columns in other_tables.items() if set(key) <= set(columns)
        )

    return [
        Relationship(name, key, find_child_tables(name, key))
        for name, key in PARENT_KEYS.items()
    ]


def _referenced_values(tables: Tables, relationship: Relationship) -> DataFrame:
    """Return each child table's foreign key values with a row count and an orphan flag."""
    key_cols = list(relationship.key)
    child_keys_df = union_all(
        tables[child].select(lit(child).alias("child_table"), *key_cols)
        for child in relationship.children
    )
    key_counts_df = (
        child_keys_df.dropna(subset=key_cols).groupBy("child_table", *key_cols).count()
    )
    parent_keys_df = (
        tables[relationship.parent]
        .select(*key_cols)
        .distinct()
        .withColumn("_known", lit(True))
    )
    return key_counts_df.join(parent_keys_df, key_cols, "left").select(
        "child_table",
        lit(key_cols[0]).alias("child_column"),
        lit(relationship.parent).alias("parent_table"),
        "count",
        col("_known").isNull().alias("orphan"),
    )


def check_foreign_keys(
    tables: Tables, relationships: Sequence[Relationship] | None = None
) -> DataFrame:
    """Count checked rows, orphan rows and distinct orphan values for each foreign key.

    All child tables of a parent are pre-aggregated by key value and checked in a single join.
    """
    relationships = relationships or declared_relationships()
    reference_dfs = [
        _referenced_values(tables, relationship) for relationship in relationships
    ]
    foreign_keys = [
        {
            "child_table": child,
            "child_column": relationship.key[0],
            "parent_table": relationship.parent,
        }
        for relationship in relationships
        for child in relationship.children
    ]
    return (
        union_all(
            [
                create_literal_df(reference_dfs[0].sparkSession, foreign_keys),
                *reference_dfs,
            ]
        )
        .groupBy("child_table", "child_column", "parent_table")
        .agg(
            or_zero(F.sum("count")).alias("checked_rows"),
            or_zero(F.sum(when(col("orphan"), col("count")))).alias("orphan_rows"),
            count_if("orphan").alias("orphan_values"),
        )
    )


def check_domains(tables: Tables) -> DataFrame:
    """Count non-null values and target domain violations for each constrained source column.

    Each table is scanned once, regardless of how many constraints it has.
    """

    def check_table(table: str, target_fields: Mapping[str, model.Field]) -> DataFrame:
        counts = []
        for column, field in target_fields.items():
            value = diagnosis_code() if field.name == "diagnosis_cd" else col(column)
            counts.append(
                struct(
                    lit(table).alias("table_name"),
                    lit(column).alias("column_name"),
                    count(column).alias("checked_rows"),
                    count_if(is_outside_domain(field, value)).alias("violations"),
                )
            )
        return (
            tables[table].agg(array(*counts).alias("counts")).select(inline("counts"))
        )

    return union_all(
        check_table(table, target_fields)
        for table, target_fields in TARGET_FIELDS.items()
    )


def find_key_spelling_conflicts(
    tables: Tables, columns: Mapping[str, Sequence[str]] = TEXT_KEYS
) -> DataFrame:
    """Find keys that differ only in case or trailing spaces, with their most common spelling."""

    def unpivot_columns(table: str, names: Sequence[str]) -> DataFrame:
        qualified_cols = [col(name).alias(f"{table}.{name}") for name in names]
        return (
            tables[table]
            .select(*qualified_cols)
            .unpivot([], None, "source_column", "spelling")
        )

    spellings_df = (
        union_all(unpivot_columns(table, names) for table, names in columns.items())
        .filter("spelling IS NOT NULL")
        .groupBy("source_column", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", normalize_text("spelling"))
    )
    canonical_spelling = most_common_spelling("spelling", "row_count")
    conflicts_df = (
        spellings_df.groupBy("source_column", "folded")
        .agg(count("*").alias("variants"), canonical_spelling.alias("usual_spelling"))
        .filter("variants > 1")
        .drop("variants")
    )
    return lookup_join(spellings_df, conflicts_df, ["source_column", "folded"], "inner")
