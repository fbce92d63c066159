"""Splits rows into accepted and quarantined partitions at write time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from wardstar.storage.files import COMPACT_PARQUET_OPTIONS, Folder


@dataclass(frozen=True)
class QuarantineOutput:
    """Paths of the accepted and quarantined Parquet partitions of a validated write."""

    location: str

    @property
    def accepted(self) -> str:
        return f"{self.location}/verdict=accepted"

    @property
    def quarantined(self) -> str:
        return f"{self.location}/verdict=quarantined"


def write_with_quarantine(
    df: DataFrame, is_rejected: Column, location: str
) -> QuarantineOutput:
    """Write accepted and rejected rows to separate partitions in a single pass.

    The input is evaluated once, and each row is written to exactly one partition.
    """
    verdict = when(is_rejected, "quarantined").otherwise("accepted")
    writer = df.withColumn("verdict", verdict).write.options(**COMPACT_PARQUET_OPTIONS)
    writer.partitionBy("verdict").parquet(location)
    output = QuarantineOutput(location)
    for path in (output.accepted, output.quarantined):
        Folder(df.sparkSession, path).create()
    return output
