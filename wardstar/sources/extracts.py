"""Ingestion of the hospital's CSV extracts into typed source tables.

An extract has a header row, uses RFC 4180 quoting, and distinguishes null (an empty field) from
an empty string (``""``). Fields may contain line breaks, so files aren't splittable and large
tables should be delivered as multiple files. An extract's line endings must be all LF or all CRLF.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardstar.session import map_concurrently
from wardstar.sources import schemas
from wardstar.sources.locations import table_file_name
from wardstar.storage.files import Folder

# Options that Spark's CSV reader and writer both need for this format.
EXTRACT_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

RAW_RECORD = "raw_record"


@dataclass(frozen=True)
class IngestResult:
    """The loaded rows and quarantined malformed records of one table."""

    loaded: DataFrame
    quarantined: DataFrame


def extract_file_name(table: str) -> str:
    """Return the name of a table's CSV file or directory within the extracts directory."""
    return f"{table}.csv"


def _detect_line_ending(spark: SparkSession, path: str) -> str | None:
    """Return CRLF if the header of an uncompressed extract ends with it, otherwise None.

    The parser's own auto-detection would also convert each CRLF inside a field to LF.
    """
    for file_uri in spark.read.text(path).inputFiles()[:1]:
        parent_dir, _, file_name = unquote(file_uri).rpartition("/")
        if (
            Folder(spark, parent_dir)
            .head(file_name, 4096)
            .partition(b"\n")[0]
            .endswith(b"\r")
        ):
            return "\r\n"
    return None


def read_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an extract with the table's declared schema, failing on a header mismatch.

    ``raw_record`` holds the original text of malformed records and is null for valid ones.
    """
    return spark.read.options(**EXTRACT_CSV_OPTIONS).csv(
        path,
        schema=f"{schemas.schema_ddl(table)}, {RAW_RECORD} string",
        enforceSchema=False,
        multiLine=True,
        lineSep=_detect_line_ending(spark, path),
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=RAW_RECORD,
        # Spark reads "" as null by default. With a unique sentinel, only empty fields are null.
        nullValue=uuid.uuid4().hex,
    )


def ingest(
    spark: SparkSession,
    extracts_dir: str,
    target: str,
    tables: Iterable[str] = tuple(schemas.SOURCE_TABLES),
) -> dict[str, IngestResult]:
    """Load CSV extracts into a new source directory, quarantining malformed records there."""

    def write_and_reload(df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def ingest_table(table: str) -> IngestResult:
        # Persist to parse all columns once: column pruning would hide malformed values.
        parsed_df = read_extract(
            spark, f"{extracts_dir}/{extract_file_name(table)}", table
        ).persist()
        try:
            is_valid = col(RAW_RECORD).isNull()
            return IngestResult(
                write_and_reload(
                    parsed_df.filter(is_valid).drop(RAW_RECORD),
                    f"{target}/{table_file_name(table)}",
                ),
                write_and_reload(
                    parsed_df.filter(~is_valid),
                    f"{target}/quarantine/{table_file_name(table)}",
                ),
            )
        finally:
            parsed_df.unpersist()

    return map_concurrently(spark, ingest_table, tables)
