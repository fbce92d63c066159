"""Attribution of transfusions to care units, and per-unit usage metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, struct

from wardstar.clinical.safety import hemoglobin_around_transfusion
from wardstar.functions.times import DAY, seconds_between
from wardstar.operators.counts import with_repeated_id
from wardstar.operators.intervals import as_point_intervals, as_intervals, overlap_join
from wardstar.operators.joins import lookup_join
from wardstar.storage.scratch import materialize

# In g/dL.
MAX_VALID_HEMOGLOBIN = 25


def with_unit_at_start(transfusions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add the ``transfer_id`` and ``careunit`` active at each start time, or nulls if none match.

    If transfers overlap, use the latest ``intime`` and break ties by the highest ``transfer_id``.
    """
    transfusions = materialize(transfusions)
    join_keys = ["hadm_id", "starttime"]
    starts = as_point_intervals(
        transfusions.select(*join_keys).distinct(), "starttime", *join_keys
    )
    valid_transfers = transfers.filter(
        "hadm_id IS NOT NULL AND careunit IS NOT NULL"
    ).withColumn("movement", struct("intime", "transfer_id", "careunit"))
    transfer_intervals = as_intervals(
        valid_transfers, "intime", "outtime", "hadm_id", "movement", open_ended=True
    )
    active_transfers = (
        overlap_join(
            starts, transfer_intervals, ["hadm_id"], [], {"latest": (F.max, "movement")}
        )
        .groupBy(*join_keys)
        .agg(F.max("latest").alias("latest"))
    )
    joined = lookup_join(transfusions, active_transfers, join_keys)
    return joined.select(*transfusions.columns, "latest.transfer_id", "latest.careunit")


def trigger_review(
    red_cell_events: DataFrame,
    readings: DataFrame,
    transfers: DataFrame,
    restrictive_threshold: float = 7,
    liberal_threshold: float = 8,
) -> DataFrame:
    """Count each care unit's red-cell transfusions by pre-transfusion hemoglobin level.

    Implausible readings, such as placeholders, are skipped and the previous valid reading is used.
    """
    value = col("valuenum")
    hemoglobin = col("before_value")
    valid_readings = readings.filter((value > 0) & (value <= MAX_VALID_HEMOGLOBIN))
    transfusions = hemoglobin_around_transfusion(red_cell_events, valid_readings)
    is_restrictive = hemoglobin < restrictive_threshold
    is_liberal = hemoglobin >= liberal_threshold
    return (
        with_unit_at_start(
            transfusions.select("hadm_id", "starttime", "before_value"), transfers
        )
        .groupBy("careunit")
        .agg(
            count("*").alias("transfusions"),
            count_if(hemoglobin.isNull()).alias("unmeasured"),
            count_if(is_restrictive).alias("restrictive"),
            count_if(~is_restrictive & ~is_liberal).alias("borderline"),
            count_if(is_liberal).alias("liberal"),
            avg(hemoglobin).alias("mean_hemoglobin"),
        )
    )


def icu_product_use_rate(icustays: DataFrame, transfusions: DataFrame) -> DataFrame:
    """Compute bags per 100 ICU days, by product and the ICU stay's first care unit."""
    starts = (
        transfusions.select("hadm_id", "itemid", "orderid", "starttime")
        .dropna()
        .distinct()
    )
    starts = with_repeated_id(
        materialize(starts), "orderid", within=["hadm_id", "itemid"]
    )
    bags = as_point_intervals(starts, "starttime", "hadm_id", "itemid", "repeated_id")
    icu_intervals = as_intervals(
        icustays, "intime", "outtime", "hadm_id", "stay_id", "first_careunit"
    )
    aggregates = {"single": (F.sum, col("repeated_id").isNull().cast("bigint"))}
    usage = (
        overlap_join(
            icu_intervals, bags, ["hadm_id"], ["itemid", "repeated_id"], aggregates
        )
        .groupBy("first_careunit", "itemid")
        .agg(
            (F.sum("single") + count_distinct("stay_id", "repeated_id")).alias("bags"),
            count_distinct("stay_id").alias("treated_stays"),
        )
    )
    exposure = (
        icustays.filter("outtime > intime")
        .groupBy(col("first_careunit").alias("unit"))
        .agg((F.sum(seconds_between("intime", "outtime")) / DAY).alias("icu_days"))
    )
    return (
        usage.join(exposure, col("first_careunit").eqNullSafe(col("unit")))
        .drop("unit")
        .withColumn("bags_per_100_days", 100 * col("bags") / col("icu_days"))
    )
