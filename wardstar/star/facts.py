"""Builds the three fact table loads: test results, diagnoses and transfusions.

Each load returns candidate facts: the fact table columns it populates, plus the natural keys
``careunit``, ``start_time`` and ``end_time``, which make rejected facts human-readable. The fact
table has no primary key, and source duplicates are preserved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    lit,
    when,
)

from wardstar.config import LoadConfig
from wardstar.functions import times
from wardstar.functions.numbers import or_zero, round_measure
from wardstar.operators.asof import join_as_of_day
from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    hint_if_small,
    lookup_join,
)
from wardstar.operators.time_sets import filter_by_key_membership
from wardstar.sources.selections import (
    select_admit_transfers,
    mark_transfused,
    filter_to_event_stays,
)
from wardstar.star.constraints import is_outside_domain
from wardstar.star.model import DIAGNOSIS, FACTS, MEASURE, RESULT, TRANSFUSION
from wardstar.storage.scratch import store

STAY_KEYS = ["subject_id", "hadm_id"]

# Maps each transfusion fact measure to its source event column.
MEASURE_SOURCES = {
    "QUANTITY_NUM": "totalamount",
    "RATE-NVAL_NUM": "rate",
    "AMOUNT-NVAL_NUM": "amount",
    "ORIGINALAMOUNT-NVAL_NUM": "originalamount",
    "ORIGINALRATE-NVAL_NUM": "originalrate",
    "PATIENTWEIGHT-NVAL_NUM": "patientweight",
}

TEXT_VALUE, NUMERIC_VALUE = "T", "N"


def _as_facts(
    df: DataFrame,
    concept: Column,
    start_column: str,
    end_column: str | None,
    values: dict[str, Column],
) -> DataFrame:
    columns = {
        "ENCOUNTER_NUM": col("hadm_id"),
        "PATIENT_NUM": col("subject_id"),
        "CONCEPT_CD": concept,
        "PROVIDER_ID": col("provider_cd"),
        "START_DATE": times.date_key(start_column),
        "END_DATE": times.date_key(end_column) if end_column else None,
        "careunit": col("careunit"),
        "start_time": times.as_timestamp_ntz(start_column),
        "end_time": times.as_timestamp_ntz(end_column) if end_column else None,
        **values,
    }
    return df.select(
        *(value.alias(name) for name, value in columns.items() if value is not None)
    )


def _with_provider_key(admit_transfers: DataFrame, providers: DataFrame) -> DataFrame:
    """Look up the provider key before later joins fan out. A null care unit gets a null key."""
    return lookup_join(
        admit_transfers, providers.select("careunit", "provider_cd"), ["careunit"]
    )


def admitting_units(
    transfers: DataFrame, providers: DataFrame, config: LoadConfig = LoadConfig()
) -> DataFrame:
    """Return the patient, stay, care unit and provider key of each admit transfer."""
    return _with_provider_key(
        select_admit_transfers(transfers, config.admit_event), providers
    )


def _lookback_windows(admissions: DataFrame, lookback_years: int) -> DataFrame:
    """Return the inclusive date range in which test results are attributed to each stay."""
    return admissions.select(
        *STAY_KEYS,
        times.first_day_of_lookback("admittime", lookback_years).alias("first_day"),
        col("dischtime").cast("date").alias("last_day"),
    ).filter("first_day <= last_day")


def _latest_result_days(
    omr: DataFrame, admissions: DataFrame, lookback_years: int
) -> DataFrame:
    result_days = omr.select("subject_id", col("chartdate").alias("day")).distinct()
    windows = _lookback_windows(admissions, lookback_years)
    running_aggs = {"chartdate": (F.max, "day")}
    joined_df = join_as_of_day(
        windows, result_days, ["subject_id"], col("last_day"), "day", running_aggs
    )
    return joined_df.filter("chartdate >= first_day").select(*STAY_KEYS, "chartdate")


def _result_units(
    transfers: DataFrame, config: LoadConfig
) -> tuple[DataFrame, list[str]]:
    """Return the distinct care units that results are attributed to, and their join keys."""
    join_keys = STAY_KEYS if config.provider_scope == "stay" else ["subject_id"]
    return (
        select_admit_transfers(transfers, config.admit_event)
        .select(*join_keys, "careunit")
        .distinct(),
        join_keys,
    )


def latest_result_dates(
    omr: DataFrame,
    admissions: DataFrame,
    transfers: DataFrame,
    config: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Return the latest test date and result count in the lookback window, per stay and care unit.

    The count is the difference between the patient's running counts at the window boundaries,
    which avoids a range join between stays and results.
    """
    daily_counts = omr.groupBy("subject_id", col("chartdate").alias("day")).count()
    boundaries = _lookback_windows(admissions, config.lookback_years).withColumn(
        "closing", explode(array(lit(False), lit(True)))
    )
    is_window_end = col("closing")
    as_of_day = when(is_window_end, col("last_day")).otherwise(date_sub("first_day", 1))
    running_aggs = {"chartdate": (F.max, "day"), "results": (F.sum, "count")}
    stays = (
        join_as_of_day(
            boundaries, daily_counts, ["subject_id"], as_of_day, "day", running_aggs
        )
        .groupBy(*STAY_KEYS)
        .agg(
            F.max("chartdate").alias("chartdate"),
            F.sum(or_zero("results") * when(is_window_end, 1).otherwise(-1)).alias(
                "results_in_window"
            ),
        )
        .filter("results_in_window > 0")
    )
    units, join_keys = _result_units(transfers, config)
    return stays.join(units, join_keys).select(
        *STAY_KEYS, "careunit", "chartdate", "results_in_window"
    )


def result_facts(
    omr: DataFrame,
    admissions: DataFrame,
    transfers: DataFrame,
    providers: DataFrame,
    config: LoadConfig = LoadConfig(),
) -> DataFrame:
    """Build one text fact per care unit for each named result on a stay's latest test date.

    The latest date is taken across all test names, from the start of the pre-admission lookback
    through discharge. One result can therefore be attributed to several stays.
    """
    units, join_keys = _result_units(transfers, config)
    joined_df = (
        _latest_result_days(omr, admissions, config.lookback_years)
        .join(_with_provider_key(units, providers), join_keys)
        .join(omr.filter("result_name IS NOT NULL"), ["subject_id", "chartdate"])
    )
    values = {"VALTYPE_CD": lit(TEXT_VALUE), "TVAL_CHAR": col("result_value")}
    return _as_facts(joined_df, col("result_name"), "chartdate", None, values)


def count_stays_per_cohort_code(
    diagnoses_icd: DataFrame, transfusions: DataFrame
) -> DataFrame:
    """Count transfused and non-transfused stays for each ICD code found on a transfused stay."""
    stay_codes = (
        diagnoses_icd.filter("icd_code IS NOT NULL")
        .select("hadm_id", "icd_code")
        .distinct()
    )
    is_transfused = col("transfused")
    return (
        mark_transfused(stay_codes, transfusions)
        .groupBy("icd_code")
        .agg(
            count_if(is_transfused).alias("transfused_stays"),
            count_if(~is_transfused).alias("other_stays"),
        )
        .filter("transfused_stays > 0")
    )


def cohort_diagnoses(
    diagnoses_icd: DataFrame, transfusions: DataFrame, scope: str
) -> DataFrame:
    """Filter diagnoses to transfused stays (scope ``stay``) or to their codes (scope ``code``)."""
    diagnoses = diagnoses_icd.filter("icd_code IS NOT NULL").select(
        *STAY_KEYS, "icd_code", "icd_version"
    )
    transfused_stay_diagnoses = filter_to_event_stays(diagnoses, transfusions)
    if scope == "stay":
        return transfused_stay_diagnoses
    codes = materialize_and_broadcast_if_small(
        transfused_stay_diagnoses.select("icd_code").distinct()
    )
    return diagnoses.join(codes, "icd_code", "left_semi")


def diagnosis_facts(
    cohort: DataFrame, units: DataFrame, stays: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Build one fact per cohort diagnosis and admit transfer, spanning admission to discharge.

    ``units`` comes from :func:`admitting_units`, and ``stays`` and ``diagnoses`` are dimensions.
    Unmatched lookups leave nulls, which the fact table's constraint checks report.
    """
    diagnosis_keys = ["icd_code", "icd_version"]
    joined_df = (
        lookup_join(
            cohort, diagnoses.select(*diagnosis_keys, "diagnosis_cd"), diagnosis_keys
        )
        .join(stays.select(*STAY_KEYS, "admittime", "dischtime"), STAY_KEYS, "left")
        .join(units, STAY_KEYS, "left")
    )
    values = {"VALTYPE_CD": lit(NUMERIC_VALUE)}
    return _as_facts(joined_df, col("diagnosis_cd"), "admittime", "dischtime", values)


def transfusion_facts(transfusions: DataFrame, units: DataFrame) -> DataFrame:
    """Build one numeric fact per transfusion and admit transfer.

    Rows with a null start time, end time or care unit are dropped. ``transfusions`` may be a
    streaming DataFrame, and ``units`` comes from :func:`admitting_units`. Measures are rounded but
    remain doubles, so that values that would overflow the decimal type can be reported.
    """
    timed_events = transfusions.filter("starttime IS NOT NULL AND endtime IS NOT NULL")
    joined_df = timed_events.join(units.filter("careunit IS NOT NULL"), STAY_KEYS)
    values = {
        "VALTYPE_CD": lit(NUMERIC_VALUE),
        "TVAL_CHAR": col("ordercategoryname"),
        "VALUEFLAG_CD": col("isopenbag").cast("string"),
        **{
            measure: round_measure(source)
            for measure, source in MEASURE_SOURCES.items()
        },
    }
    return _as_facts(
        joined_df, col("itemid").cast("string"), "starttime", "endtime", values
    )


def has_oversized_measure() -> Column:
    """Return a predicate for candidate transfusion facts with a decimal overflow in any measure."""
    overflows = [
        is_outside_domain(FACTS[measure], col(measure)) for measure in MEASURE_SOURCES
    ]
    return greatest(lit(False), *overflows)


def fact_load_type() -> Column:
    """Infer the load type of a stored fact.

    Results are the only text facts. Among numeric facts, diagnosis codes always have an underscore
    before the version, while item IDs never contain one.
    """
    return (
        when(col("VALTYPE_CD") == TEXT_VALUE, RESULT)
        .when(col("CONCEPT_CD").contains("_"), DIAGNOSIS)
        .otherwise(TRANSFUSION)
    )


def load_type_for_numeric_code(concept_code: str) -> str:
    """Return the load type that produces a concept's numeric facts. See :func:`fact_load_type`."""
    return DIAGNOSIS if "_" in concept_code else TRANSFUSION


def get_referenced_dates(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return ``date_id`` and ``full_date`` for the small subset of dates that stored facts use."""
    keys = facts.select(explode(array("START_DATE", "END_DATE")).alias("date_id"))
    referenced_dates = filter_by_key_membership(
        dates.select("date_id", "full_date"), keys, "date_id", shared=True
    )
    return hint_if_small(store(referenced_dates))


def with_date_roles(
    facts: DataFrame,
    dates: DataFrame,
    time_column: str = "full_date",
    *,
    ended_only: bool = False
) -> DataFrame:
    """Add ``start_time`` and ``end_time`` from one of the date dimension's timestamp columns."""
    start_dates = dates.select(
        col("date_id").alias("START_DATE"), col(time_column).alias("start_time")
    )
    end_dates = dates.select(
        col("date_id").alias("_end"), col(time_column).alias("end_time")
    )

    # END_DATE is mostly null. The negated START_DATE also matches no key, but avoids join skew.
    keyed_df = facts.withColumn("_end", coalesce("END_DATE", -col("START_DATE")))
    with_start_df = lookup_join(keyed_df, start_dates, ["START_DATE"], "inner")
    joined_df = lookup_join(
        with_start_df, end_dates, ["_end"], "inner" if ended_only else "left"
    )
    return joined_df.select(*facts.columns, "start_time", "end_time")


def with_careunit(facts: DataFrame, providers: DataFrame) -> DataFrame:
    """Add ``careunit`` to stored facts by joining the provider dimension."""
    units = providers.select(col("provider_cd").alias("PROVIDER_ID"), "careunit")
    return lookup_join(facts, units, ["PROVIDER_ID"], "inner")


def denormalize_facts(
    facts: DataFrame, dates: DataFrame, providers: DataFrame
) -> DataFrame:
    """Join care units and timestamps onto stored facts, dropping columns that no load populates."""
    fk_columns = [field.name for field in FACTS.foreign_keys]
    value_columns = ["VALTYPE_CD", "TVAL_CHAR", "VALUEFLAG_CD", *MEASURE_SOURCES]
    joined_df = with_date_roles(with_careunit(facts, providers), dates)
    return normalize_fact_columns(
        joined_df.select(
            *fk_columns, "careunit", "start_time", "end_time", *value_columns
        )
    )


def normalize_fact_columns(df: DataFrame) -> DataFrame:
    """Rename columns to SQL-safe snake_case and cast measures to their declared type."""

    def cast_if_measure(column: str) -> Column:
        return (
            col(column).try_cast(MEASURE) if column in MEASURE_SOURCES else col(column)
        )

    return df.select(
        *(cast_if_measure(c).alias(c.lower().replace("-", "_")) for c in df.columns)
    )
