"""Jobs that derive one source directory from another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wardstar.operators.joins import union_all
from wardstar.sources.records import Records
from wardstar.sources.sampling import write_patient_sample
from wardstar.storage.scratch import create_scratch_dir

_ROW_COUNT_COLUMNS = {
    "admissions": "admission_rows",
    "transfers": "transfer_rows",
    "inputevents": "input_rows",
    "diagnoses_icd": "diagnosis_rows",
    "omr": "result_rows",
}


def patient_sample_extract(spark: SparkSession, source: str) -> DataFrame:
    """Write a deterministic 10% sample of patients and their records, and count rows per patient."""
    target = create_scratch_dir(spark, "sample")
    tables = ["patients", *_ROW_COUNT_COLUMNS]
    sampled_dfs = write_patient_sample(Records(spark, source), target, tables=tables)
    tagged_df = union_all(
        df.select("subject_id", lit(table).alias("origin"))
        for table, df in sampled_dfs.items()
    )
    count_exprs = [
        count_if(col("origin") == table).alias(column)
        for table, column in _ROW_COUNT_COLUMNS.items()
    ]
    return tagged_df.groupBy("subject_id").agg(*count_exprs)
