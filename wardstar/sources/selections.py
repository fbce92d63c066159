"""Filters and projections of the raw tables that are shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wardstar.config import ADMIT_EVENT, BLOOD_KEYWORD
from wardstar.functions.text import diagnosis_code, is_named, mentions
from wardstar.operators.joins import filter_by_keys, lookup_join


def blood_items(
    d_items: DataFrame, events: DataFrame, keyword: str = BLOOD_KEYWORD
) -> DataFrame:
    """Return items with at least one event whose order category contains the keyword.

    Row-level categories are unreliable, so one match qualifies all of the item's events.
    """
    blood_item_ids = events.filter(mentions("ordercategoryname", keyword)).select(
        "itemid"
    )
    return filter_by_keys(d_items, blood_item_ids.distinct(), "itemid")


def filter_items_by_label(d_items: DataFrame, label: str) -> DataFrame:
    return d_items.filter(is_named("label", label))


def filter_events_by_items(events: DataFrame, items: DataFrame) -> DataFrame:
    """Filter batch or streaming events to those whose ``itemid`` is in ``items``."""
    return filter_by_keys(events, items, "itemid")


def select_admit_transfers(
    transfers: DataFrame, event_type: str = ADMIT_EVENT
) -> DataFrame:
    """Return the patient, stay and care unit of each admission transfer, without deduplicating."""
    return transfers.filter(is_named("eventtype", event_type)).select(
        "subject_id", "hadm_id", "careunit"
    )


def distinct_stay_ids(events: DataFrame) -> DataFrame:
    return events.select("hadm_id").distinct()


def filter_to_event_stays(df: DataFrame, events: DataFrame) -> DataFrame:
    """Return the rows whose ``hadm_id`` appears in ``events``."""
    return lookup_join(df, distinct_stay_ids(events), ["hadm_id"], "left_semi")


def mark_transfused(
    df: DataFrame, transfusions: DataFrame, join_key: str = "hadm_id"
) -> DataFrame:
    """Add a ``transfused`` flag that is true if the row's join key matches any transfusion."""
    transfused_keys = (
        transfusions.select(join_key).distinct().withColumn("transfused", lit(True))
    )
    return lookup_join(df, transfused_keys, [join_key]).fillna({"transfused": False})


def stay_diagnoses(diagnoses_icd: DataFrame) -> DataFrame:
    """Return distinct (``hadm_id``, ``diagnosis_cd``) pairs, skipping null ICD codes or versions."""
    valid_df = diagnoses_icd.filter("icd_code IS NOT NULL AND icd_version IS NOT NULL")
    return valid_df.select("hadm_id", diagnosis_code().alias("diagnosis_cd")).distinct()
