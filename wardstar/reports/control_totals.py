"""Control totals that validate a published star schema by joining facts to their dimensions.

The joins drop facts with orphaned foreign keys, leaving the totals below those of the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from wardstar.operators.joins import lookup_join
from wardstar.star.builder import Star
from wardstar.star.facts import TEXT_VALUE
from wardstar.star.model import FACTS


def _join_dimension(
    df: DataFrame, star: Star, foreign_key: str, *attributes: str
) -> DataFrame:
    """Inner join the dimension referenced by ``foreign_key`` and add the given attributes."""
    dim_table = FACTS[foreign_key].references
    columns = [col(name).alias(name.lower()) for name in attributes]
    dim_df = star.dimension(dim_table).select(
        col(dim_table.primary_key).alias(foreign_key), *columns
    )
    return lookup_join(df.drop(*attributes), dim_df, [foreign_key], "inner")


def by_dimension(star: Star) -> DataFrame:
    """Total facts, stays, patients and quantity by unit, real year, source system and value type."""
    df = _join_dimension(star.facts(), star, "CONCEPT_CD", "SOURCESYSTEM_CD")
    df = _join_dimension(df, star, "PROVIDER_ID", "careunit")

    # Pre-aggregate before the large joins: a stay's diagnoses differ only in concept, as do its results.
    df = df.groupBy(
        "ENCOUNTER_NUM",
        "PATIENT_NUM",
        "START_DATE",
        "careunit",
        "sourcesystem_cd",
        col("VALTYPE_CD").alias("valtype_cd"),
    ).agg(
        count("*").alias("facts"),
        count("END_DATE").alias("ended_facts"),
        F.sum("QUANTITY_NUM").alias("quantity"),
    )
    df = _join_dimension(
        _join_dimension(df, star, "ENCOUNTER_NUM"), star, "PATIENT_NUM"
    )
    return (
        _join_dimension(df, star, "START_DATE", "shana")
        .groupBy("careunit", "shana", "sourcesystem_cd", "valtype_cd")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("ended_facts").alias("ended_facts"),
            count_distinct("ENCOUNTER_NUM").alias("stays"),
            count_distinct("PATIENT_NUM").alias("patients"),
            F.sum("quantity").cast(df.schema["quantity"].dataType).alias("quantity"),
        )
    )


def by_encounter(star: Star) -> DataFrame:
    """Return fact and text fact counts, total quantity and first and last start times per stay."""
    return (
        _join_dimension(star.facts(), star, "START_DATE", "full_date")
        .groupBy(col("ENCOUNTER_NUM").alias("encounter_num"))
        .agg(
            count("*").alias("facts"),
            count_if(col("VALTYPE_CD") == TEXT_VALUE).alias("text_facts"),
            F.sum("QUANTITY_NUM").alias("quantity"),
            F.min("full_date").alias("first_start"),
            F.max("full_date").alias("last_start"),
        )
    )
