"""Jobs that build incrementally maintained tables from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wardstar.incremental.dates import YEAR_BUCKETS, append_timestamps
from wardstar.incremental.history import build_attribute_history
from wardstar.sources.records import Records
from wardstar.sources.schemas import BUSINESS_TABLES
from wardstar.star.dimensions import all_time_values
from wardstar.storage.scratch import create_scratch_dir
from wardstar.storage.tables import StoredTable


def date_dimension_append(spark: SparkSession, source: str) -> DataFrame:
    """Load the business tables' timestamps, then append the rest without changing existing keys.

    The second upload is applied twice to simulate a scheduler retry.
    """
    records = Records(spark, source)
    columns = records.time_columns
    tables = records.open(columns)
    business_cols = {
        table: names for table, names in columns.items() if table in BUSINESS_TABLES
    }
    other_cols = {
        table: names for table, names in columns.items() if table not in business_cols
    }

    dimension = StoredTable(
        spark, create_scratch_dir(spark, "date_dimension"), buckets=YEAR_BUCKETS
    )
    for upload_id, upload_cols in (
        (1, business_cols),
        (2, other_cols),
        (2, other_cols),
    ):
        append_timestamps(dimension, all_time_values(tables, upload_cols), upload_id)
    return dimension.read().select("date_id", "full_date", "taarich_amiti", "upload_id")


def patient_attribute_history(spark: SparkSession, source: str) -> DataFrame:
    """Write SCD2 history for each patient's ethnicity, insurance, language and marital status."""
    history = build_attribute_history(Records(spark, source)["admissions"])
    return StoredTable(spark, create_scratch_dir(spark, "patient_history")).replace(
        history
    )
