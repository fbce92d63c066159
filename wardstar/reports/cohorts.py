"""Research reports over the star schema: encounters, patient cohorts and the concept hierarchy."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    posexplode,
    struct,
    substring_index,
    when,
)

from wardstar.config import PLATELETS, RED_CELLS
from wardstar.functions import times
from wardstar.functions.numbers import or_zero
from wardstar.functions.text import is_named, mentions
from wardstar.operators.joins import lookup_join
from wardstar.sources.selections import mark_transfused
from wardstar.star.builder import Star
from wardstar.star.facts import fact_load_type
from wardstar.star.model import (
    ADMISSIONS,
    CONCEPTS,
    DIAGNOSIS,
    PATIENTS,
    RESULT,
    TRANSFUSION,
)


def encounter_summary(star: Star) -> DataFrame:
    """Return one row per stay with patient details, length of stay and metrics per fact load."""
    concept_stats = (
        star.facts()
        .groupBy(col("ENCOUNTER_NUM").alias("hadm_id"), "CONCEPT_CD", "VALTYPE_CD")
        .agg(
            count("*").alias("facts"),
            F.sum("QUANTITY_NUM").alias("quantity"),
            F.min("START_DATE").alias("first_key"),
        )
        .withColumn("load", fact_load_type())
    )

    def when_transfusion(column: str) -> Column:
        return when(col("load") == TRANSFUSION, col(column))

    count_exprs = {
        "result_names": count_if(col("load") == RESULT),
        "diagnoses": count_if(col("load") == DIAGNOSIS),
        "products": count_if(col("load") == TRANSFUSION),
        "transfusions": F.sum(when_transfusion("facts")),
    }
    stay_stats = concept_stats.groupBy("hadm_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.sum("quantity")
        .cast(concept_stats.schema["quantity"].dataType)
        .alias("volume_ml"),
        times.date_key_to_timestamp(F.min(when_transfusion("first_key"))).alias(
            "first_transfusion"
        ),
    )
    patients = star.dimension(PATIENTS).select("subject_id", "gender", "anchor_age")
    return (
        lookup_join(star.dimension(ADMISSIONS), patients, ["subject_id"])
        .join(stay_stats, "hadm_id", "left")
        .select(
            "hadm_id",
            "subject_id",
            "gender",
            "anchor_age",
            (times.seconds_between("admittime", "dischtime") / times.HOUR).alias(
                "stay_hours"
            ),
            *(or_zero(name).alias(name) for name in count_exprs),
            "volume_ml",
            "first_transfusion",
        )
    )


def concept_path_rollup(star: Star) -> DataFrame:
    """Count concepts, facts and distinct patients per system, vocabulary and concept path."""
    path = col("CONCEPT_PATH")
    ancestors = array(
        substring_index(path, "/", 2), substring_index(path, "/", 3), path
    )
    node_keys = ["level", "node_path"]
    concept_nodes = star.dimension(CONCEPTS).select(
        "CONCEPT_CD", posexplode(ancestors).alias(*node_keys)
    )

    patient_fact_counts = star.facts().groupBy("CONCEPT_CD", "PATIENT_NUM").count()
    node_stats = (
        lookup_join(patient_fact_counts, concept_nodes, ["CONCEPT_CD"], "inner")
        .groupBy(*node_keys)
        .agg(
            F.sum("count").alias("facts"),
            count_distinct("PATIENT_NUM").alias("patients"),
        )
    )
    return (
        concept_nodes.groupBy(*node_keys)
        .agg(count("*").alias("concepts"))
        .join(node_stats, node_keys, "left")
        .select(
            (col("level") + 1).alias("depth"),
            "node_path",
            "concepts",
            or_zero("facts").alias("facts"),
            or_zero("patients").alias("patients"),
        )
    )


@dataclass(frozen=True)
class ConceptNameFilter:
    """Matches concepts by full name, or by substring if ``anywhere`` is set."""

    text: str
    anywhere: bool = False

    def matches(self) -> Column:
        match_fn = mentions if self.anywhere else is_named
        return match_fn("NAME_CHAR", self.text)


def cohort_selection(
    star: Star,
    index: ConceptNameFilter = ConceptNameFilter(RED_CELLS),
    required: Sequence[ConceptNameFilter] = (
        ConceptNameFilter("bleeding", anywhere=True),
    ),
    excluded: Sequence[ConceptNameFilter] = (ConceptNameFilter(PLATELETS),),
) -> DataFrame:
    """Select patients with a stay that has the index and required concepts but no excluded ones.

    A patient's index time is the start of the earliest index-concept fact in a qualifying stay.
    """
    inclusions = {
        f"has_{i}": criterion for i, criterion in enumerate([index, *required])
    }
    exclusions = {
        f"has_excluded_{i}": criterion for i, criterion in enumerate(excluded)
    }
    criteria = inclusions | exclusions
    matched_concepts = (
        star.dimension(CONCEPTS)
        .select(
            "CONCEPT_CD",
            *(criterion.matches().alias(flag) for flag, criterion in criteria.items()),
        )
        .filter(" OR ".join(criteria))
    )
    conditions = [col(flag) for flag in inclusions] + [
        ~col(flag) for flag in exclusions
    ]
    qualifying_stays = (
        lookup_join(star.facts(), matched_concepts, ["CONCEPT_CD"], "inner")
        .groupBy("PATIENT_NUM", "ENCOUNTER_NUM")
        .agg(
            *(bool_or(flag).alias(flag) for flag in criteria),
            F.min(when(col("has_0"), col("START_DATE"))).alias("index_key"),
        )
        .filter(reduce(operator.and_, conditions))
    )
    index_stay = F.min(struct("index_key", "ENCOUNTER_NUM"))
    return qualifying_stays.groupBy(col("PATIENT_NUM").alias("patient_num")).agg(
        count("*").alias("qualifying_stays"),
        index_stay["ENCOUNTER_NUM"].alias("index_encounter"),
        times.date_key_to_timestamp(index_stay["index_key"]).alias("index_time"),
    )


def demographic_transfusion_cube(
    patients: DataFrame,
    transfusions: DataFrame,
    attributes: Sequence[str] = ("gender", "ethnicity", "insurance"),
) -> DataFrame:
    """Compute the share of the patient dimension ever transfused, cubed by the attributes.

    ``rolled_up`` is the grouping ID: a bit is set for each attribute that isn't grouped by,
    with the first attribute as the most significant bit.
    """
    group_counts = (
        mark_transfused(patients, transfusions, "subject_id")
        .groupBy(*attributes)
        .agg(count("*").alias("all"), count_if("transfused").alias("treated"))
    )
    return (
        group_counts.cube(*attributes)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("all").alias("patients"),
            F.sum("treated").alias("transfused_patients"),
            (F.sum("treated") / F.sum("all")).alias("transfused_share"),
        )
        .select(
            "rolled_up",
            *attributes,
            "patients",
            "transfused_patients",
            "transfused_share",
        )
    )
