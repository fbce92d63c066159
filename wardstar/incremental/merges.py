"""Upserts new extracts into the admission, patient and transfusion order tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from wardstar.incremental import upload_label
from wardstar.star.constraints import require_primary_key
from wardstar.star.dimensions import admissions_dim, get_first_stays
from wardstar.star.model import ADMISSIONS, PATIENTS
from wardstar.storage.tables import BucketSpec, StoredTable, UpsertTable

OUTCOME_COLUMN = "outcome"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

ORDER_KEY = ("orderid", "hadm_id", "itemid")


def merge_by_key(
    table: StoredTable,
    incoming: DataFrame,
    key: Sequence[str],
    update_condition: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the table's rows merged with ``incoming`` by key, each tagged with its ``outcome``.

    ``update_condition(new, old)`` takes the incoming and existing rows as structs and returns
    whether to update a matched row.
    """
    if not table.exists():
        return incoming.withColumn(OUTCOME_COLUMN, lit(INSERTED))

    value_cols = [name for name in incoming.columns if name not in key]
    target = table.read().select(*key, struct(*value_cols).alias("old"))
    source = incoming.select(*key, struct(*value_cols).alias("new"))
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), INSERTED)
        .when(new.isNotNull() & update_condition(new, old), UPDATED)
        .otherwise(UNCHANGED)
    )
    merged = when(col(OUTCOME_COLUMN) == UNCHANGED, old).otherwise(new)
    joined = target.join(source, list(key), "full").withColumn(OUTCOME_COLUMN, outcome)
    return joined.select(
        *key, *(merged[name].alias(name) for name in value_cols), OUTCOME_COLUMN
    )


def _validate_and_overwrite(
    table: StoredTable, df: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Overwrite the table only if the written data passes primary key validation."""
    return table.replace(
        df, audit=lambda written: require_primary_key(written, key, name)
    )


def _fields(row: Column, names: Sequence[str]) -> Column:
    """Project a struct onto ``names``. Structs compare field by field, nulls equal and lowest."""
    return struct(*(row[name].alias(name) for name in names))


def upsert_admissions(dimension: StoredTable, admissions: DataFrame) -> DataFrame:
    """Insert new stays into the dimension and update those that differ in any column."""
    key = ["hadm_id"]
    merged = merge_by_key(
        dimension, admissions_dim(admissions), key, lambda new, old: new != old
    )
    return _validate_and_overwrite(dimension, merged, key, ADMISSIONS.name)


def upsert_patients(
    dimension: StoredTable, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Upsert patients from an admissions upload, which may include late-arriving earlier stays.

    The dimension records which stay each patient's attributes came from, so previous uploads
    don't need to be reread.
    """
    key = ["subject_id"]
    order_cols = ["first_admittime", "first_hadm_id"]
    first_stays = get_first_stays(admissions).withColumnsRenamed(
        {"admittime": "first_admittime", "hadm_id": "first_hadm_id"}
    )
    merged = merge_by_key(
        dimension,
        patients.join(first_stays, key),
        key,
        lambda new, old: _fields(new, order_cols) < _fields(old, order_cols),
    )
    return _validate_and_overwrite(dimension, merged, key, PATIENTS.name)


def order_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the transfusion order table maintained by :func:`merge_corrections`."""
    return UpsertTable(spark, location, ORDER_KEY, buckets=BucketSpec("hadm_id"))


def merge_corrections(
    orders: UpsertTable, events: DataFrame, upload_id: int, loaded_at: datetime
) -> None:
    """Upsert each order's first and latest versions, ranked by entry time and then volume.

    Versions may arrive out of order. Only new and changed orders are written, so only their
    ``updated_at`` is set to ``loaded_at``.
    """
    latest = struct("storetime", "totalamount")
    first = struct(
        *(col(f"first_{name}").alias(name) for name in ("storetime", "totalamount"))
    )
    versions = events.groupBy(*ORDER_KEY).agg(
        F.min(latest).alias("first"), F.max(latest).alias("last")
    )
    if orders.exists():
        existing = struct(first.alias("first"), latest.alias("last")).alias("known")
        versions = (
            versions.join(
                orders.read(near=events).select(*ORDER_KEY, existing),
                list(ORDER_KEY),
                "left",
            )
            .withColumn("first", least("first", "known.first"))
            .withColumn("last", greatest("last", "known.last"))
            .filter(~struct("first", "last").eqNullSafe(col("known")))
        )
    updates = versions.select(
        *ORDER_KEY,
        "last.*",
        col("first.storetime").alias("first_storetime"),
        col("first.totalamount").alias("first_totalamount"),
        (col("first") != col("last")).alias("was_updated"),
        lit(loaded_at).alias("updated_at"),
    )
    orders.upsert(updates, upload_label(upload_id))
