"""Admission time rebasing, and staging views over admissions and the date dimension."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_diff,
    lit,
    make_date,
    make_dt_interval,
    posexplode,
    substring_index,
    when,
)

from wardstar.config import Rebasing
from wardstar.functions.numbers import or_zero
from wardstar.functions.text import is_full_match
from wardstar.functions.times import rebase, rebase_sql
from wardstar.operators.joins import lookup_join

STAY_TIME_COLUMNS = ("admittime", "dischtime", "deathtime")
STAY_DETAIL_COLUMNS = (
    "admission_type",
    "admit_provider_id",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "ethnicity",
)

ROLE_VIEWS = tuple(f"{column}_v" for column in STAY_TIME_COLUMNS)
ADMISSIONS_VIEW = "admissions_v"
VIEWS = (*ROLE_VIEWS, ADMISSIONS_VIEW)


def rebase_admission_times(
    admissions: DataFrame, rebasing: Rebasing = Rebasing()
) -> DataFrame:
    """Rebase the admission, discharge and death timestamps to match the date dimension."""
    rebased_cols = [
        rebase(column, rebasing).alias(column) for column in STAY_TIME_COLUMNS
    ]
    return admissions.select(
        "subject_id", "hadm_id", *rebased_cols, *STAY_DETAIL_COLUMNS
    )


def shift_admissions_by_anchor_year(
    admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Shift admission timestamps by a per-patient offset, preserving order and durations.

    The offset maps the patient's anchor year to the midpoint of their ``anchor_year_group``, such
    as ``2009 - 2011``. If the anchor is missing or invalid, the offset and timestamps are null.
    """
    year_group = col("anchor_year_group")
    start_year, end_year = (
        substring_index(year_group, " - ", index).try_cast("int") for index in (1, -1)
    )
    has_valid_anchor = col("anchor_year").between(1, 9999) & is_full_match(
        year_group, "[0-9]{4} - [0-9]{4}"
    )

    def first_day_of(year: Column) -> Column:
        return make_date(when(has_valid_anchor, year), lit(1), lit(1))

    shift = date_diff(
        first_day_of(((start_year + end_year) / 2).cast("int")),
        first_day_of(col("anchor_year")),
    )
    patient_shifts = patients.select("subject_id", shift.alias("shift_days"))
    shifted_cols = [
        (col(column) + make_dt_interval("shift_days")).alias(column)
        for column in STAY_TIME_COLUMNS
    ]
    stays = lookup_join(admissions, patient_shifts, ["subject_id"])
    return stays.select("subject_id", "hadm_id", "shift_days", *shifted_cols)


def build_patient_flow(admissions: DataFrame, dates: DataFrame) -> DataFrame:
    """Count date dimension timestamps, admissions, discharges and deaths per rebased day.

    The three role-playing dimensions share the same rows, so timestamps are pre-aggregated by
    role and joined to the date dimension only once.
    """
    day_cols = ["shana", "chodesh", "yom", "yom_shavua"]
    count_cols = ("admitted", "discharged", "died")
    timestamps = admissions.select(
        posexplode(array(*STAY_TIME_COLUMNS)).alias("role", "full_date")
    )
    role_counts = [
        count_if(col("role") == role).alias(name)
        for role, name in enumerate(count_cols)
    ]
    totals = [or_zero(F.sum(name)).alias(name) for name in count_cols]
    return (
        dates.join(
            timestamps.groupBy("full_date").agg(*role_counts), "full_date", "left"
        )
        .groupBy(*day_cols)
        .agg(count("*").alias("time_points"), *totals)
    )


def register_session_views(
    dates: DataFrame, admissions: DataFrame, rebasing: Rebasing = Rebasing()
) -> None:
    """Register the four staging views as session-scoped temp views, without a persisted layer."""
    for view in ROLE_VIEWS:
        dates.createOrReplaceTempView(view)
    rebase_admission_times(admissions, rebasing).createOrReplaceTempView(
        ADMISSIONS_VIEW
    )


def build_catalog_view_sql(
    dates_table: str, admissions_table: str, rebasing: Rebasing = Rebasing()
) -> dict[str, str]:
    """Return the catalog SQL definitions of the four staging views, keyed by view name."""
    rebased_exprs = [
        f"{rebase_sql(column, rebasing)} AS {column}" for column in STAY_TIME_COLUMNS
    ]
    select_list = ", ".join(
        ["subject_id", "hadm_id", *rebased_exprs, *STAY_DETAIL_COLUMNS]
    )
    role_queries = dict.fromkeys(ROLE_VIEWS, f"SELECT * FROM {dates_table}")
    return role_queries | {
        ADMISSIONS_VIEW: f"SELECT {select_list} FROM {admissions_table}"
    }
