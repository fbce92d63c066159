"""Patient-level sampling of a source directory, for trial loads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wardstar.functions.numbers import hash_fraction
from wardstar.session import map_concurrently
from wardstar.sources.locations import table_file_name
from wardstar.sources.records import Records
from wardstar.sources.schemas import SOURCE_TABLES


def write_patient_sample(
    records: Records,
    target: str,
    share: float = 0.1,
    seed: int = 1,
    tables: Iterable[str] = tuple(SOURCE_TABLES),
) -> dict[str, DataFrame]:
    """Write all rows of the sampled patients, and the full lookup tables, to a new directory.

    Sampling depends only on the patient ID and the seed. It is therefore stable when rows are
    reordered or added, and each table can be filtered during its own scan, before any join.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"the share must lie between 0 and 1, not {share}")
    is_sampled = hash_fraction("subject_id", seed) < share
    tables = records.open(tables)
    sampled_patients = records["patients"].filter(is_sampled)

    def write_table(table: str) -> DataFrame:
        df = tables[table]
        if "subject_id" in df.columns:
            df = (
                df.filter(is_sampled)
                .join(sampled_patients, "subject_id", "left_semi")
                .select(*df.columns)
            )
        path = f"{target}/{table_file_name(table)}"
        df.write.parquet(path)
        return records.spark.read.schema(df.schema).parquet(path)

    return map_concurrently(records.spark, write_table, tables)
