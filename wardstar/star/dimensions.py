"""Builds candidate rows for the seven dimensions, before constraint validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, lit, struct, translate

from wardstar.config import ADMIT_EVENT, LoadConfig, Rebasing
from wardstar.functions import times
from wardstar.functions.numbers import hashed_key
from wardstar.functions.text import diagnosis_code
from wardstar.operators.joins import union_all
from wardstar.operators.scans import with_running_aggregates
from wardstar.operators.time_sets import (
    distinct_times,
    explode_minutes,
    build_minute_masks,
)
from wardstar.sources.selections import select_admit_transfers
from wardstar.star.model import ADMISSIONS, CONCEPTS, DATES, DIAGNOSES

# Attributes recorded per stay. The patient dimension takes them from the earliest stay.
STAY_ATTRIBUTES = ("ethnicity", "insurance", "language", "marital_status")

# Placeholder provider for admissions with a null care unit.
UNNAMED_UNIT = "discharge"

# The date dimension's timestamp columns, which all share the same time of day.
DATE_TIME_COLUMNS = ("full_date", "corrected_date", "taarich_amiti")


def admissions_dim(admissions: DataFrame) -> DataFrame:
    """Return one row per hospital stay, with its source timestamps and locations."""
    return admissions.select(*ADMISSIONS.columns)


def get_first_stays(admissions: DataFrame) -> DataFrame:
    """Return each patient's earliest stay and its attributes. Null admission times sort first.

    Using ``min`` instead of a ranking window allows partial aggregation before the shuffle, which
    helps for patients with many stays.
    """
    stay = struct("admittime", "hadm_id", *STAY_ATTRIBUTES)
    first_stays = admissions.groupBy("subject_id").agg(F.min(stay).alias("stay"))
    return first_stays.select("subject_id", "stay.*")


def patients_dimension(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return patients with at least one admission, with attributes from their earliest stay."""
    return patients.join(
        get_first_stays(admissions).drop("admittime", "hadm_id"), "subject_id"
    )


def time_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the columns into ``full_date`` in a single scan, dropping nulls."""
    timestamps = array(*(times.as_timestamp_ntz(column) for column in columns))
    return df.select(explode(timestamps).alias("full_date")).filter(
        "full_date IS NOT NULL"
    )


def all_time_values(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Union the non-null values of the given columns across tables, keeping duplicates."""
    return union_all(
        time_values(tables[table], names) for table, names in columns.items()
    )


def date_dimension(timestamps: DataFrame, rebasing: Rebasing = Rebasing()) -> DataFrame:
    """Return each distinct ``full_date`` with its key, rebased timestamp and calendar attributes.

    Calendar attributes are computed once per hour and reused for its minutes. Hours are sorted
    within each partition so that Parquet can delta-encode them efficiently.
    """
    hours = build_minute_masks(
        timestamps, times.to_seconds("full_date")
    ).sortWithinPartitions("hour")
    hours = hours.withColumn("full_date", times.from_seconds("hour"))
    minute_offset = col("minute").cast("interval minute")
    shifted_columns = {name: col(name) + minute_offset for name in DATE_TIME_COLUMNS}
    return (
        explode_minutes(
            derive_date_attributes(hours, rebasing, kept=["hour", "minutes"])
        )
        .withColumn("date_id", col("date_id") + col("minute") * times.MINUTE)
        .withColumns(shifted_columns | {"daka": col("minute")})
        .select(*DATES.columns)
    )


def derive_date_attributes(
    dates: DataFrame, rebasing: Rebasing = Rebasing(), kept: Sequence[str] = ()
) -> DataFrame:
    """Derive the date dimension columns from ``full_date``, preceded by the ``kept`` columns."""
    return dates.select(
        *kept,
        times.date_key("full_date").alias("date_id"),
        "full_date",
        times.clamp_leap_day("full_date").alias("corrected_date"),
        times.rebase("full_date", rebasing).alias("taarich_amiti"),
    ).withColumns(times.calendar_attributes("taarich_amiti"))


def dense_date_keys(timestamps: DataFrame) -> DataFrame:
    """Assign sequential keys from 1 to the distinct ``full_date`` values in chronological order.

    Rows are numbered within weekly buckets. Only the weekly counts, about 5,000 per century, are
    shuffled to a single partition.
    """
    dates = distinct_times(timestamps, "full_date")
    week = times.time_bucket("full_date", times.WEEK)
    keyed_df = with_running_aggregates(
        dates, [], ["full_date"], week, {"date_id": (F.sum, lit(1))}
    )
    return keyed_df.select("date_id", "full_date")


def diagnoses_dimension(d_icd_diagnoses: DataFrame) -> DataFrame:
    """Return the diagnosis dictionary, keyed by ICD code and version."""
    return d_icd_diagnoses.select(
        diagnosis_code().alias("diagnosis_cd"),
        "icd_code",
        "icd_version",
        col("long_title").alias("diagnosis_name"),
    ).distinct()


def provider_dimension(
    transfers: DataFrame, admit_event: str = ADMIT_EVENT
) -> DataFrame:
    """Return the distinct admitting care units, with hash keys that are stable across loads."""
    units = (
        select_admit_transfers(transfers, admit_event)
        .select("careunit")
        .fillna(UNNAMED_UNIT)
        .distinct()
    )
    return units.select(
        hashed_key("careunit").alias("provider_cd"),
        lit(admit_event).alias("eventtype"),
        "careunit",
    )


def _to_concepts(
    df: DataFrame, source_system: str, category: str, code: Column, name_column: str
) -> DataFrame:
    return df.select(
        concat(lit(f"/{source_system}/{category}/"), translate(code, " ", "_")).alias(
            "CONCEPT_PATH"
        ),
        code.alias("CONCEPT_CD"),
        col(name_column).alias("NAME_CHAR"),
        lit(source_system).alias("SOURCESYSTEM_CD"),
        lit(1).alias("UPLOAD_ID"),
    )


def item_concepts(blood_products: DataFrame, source_system: str) -> DataFrame:
    return _to_concepts(
        blood_products, source_system, "items", col("itemid").cast("string"), "label"
    )


def diagnosis_concepts(diagnoses: DataFrame, source_system: str) -> DataFrame:
    return _to_concepts(
        diagnoses, source_system, DIAGNOSES.name, col("diagnosis_cd"), "diagnosis_name"
    )


def result_concepts(omr: DataFrame, source_system: str) -> DataFrame:
    result_names = omr.select("result_name").distinct()
    return _to_concepts(
        result_names, source_system, "omr", col("result_name"), "result_name"
    )


def concept_dimension(
    blood_products: DataFrame,
    diagnoses: DataFrame,
    omr: DataFrame,
    config: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Union the blood product, diagnosis and test name vocabularies, ranked in that order.

    Codes are unique within a vocabulary. The rank breaks ties when a code appears in several.
    """
    vocabularies = (
        item_concepts(blood_products, config.source_name),
        diagnosis_concepts(diagnoses, config.staging_name),
        result_concepts(omr, config.source_name),
    )
    return union_all(
        concepts.withColumn(CONCEPTS.precedence, lit(rank))
        for rank, concepts in enumerate(vocabularies)
    )
