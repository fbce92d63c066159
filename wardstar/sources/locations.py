"""Source locations for raw tables: a directory of Parquet tables or a Spark catalog database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from wardstar.storage.files import Folder
from wardstar.storage.layers import quote_identifier

CATALOG_PREFIX = "catalog:"


def table_file_name(table: str) -> str:
    """Return the name of a table's Parquet file or directory within a source directory."""
    return f"{table}.parquet"


class SourceFolder:
    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)

    def _path(self, table: str) -> str:
        return f"{self._folder.location}/{table_file_name(table)}"

    def has(self, table: str) -> bool:
        return self._folder.has(table_file_name(table))

    def read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(self._path(table))

    def sql_name(self, table: str) -> str:
        return f"parquet.{quote_identifier(self._path(table))}"

    def state_of(self, table: str) -> object:
        """Return a fingerprint that changes when the table is overwritten or appended to."""
        return self._folder.state_of(table_file_name(table))


class SourceDatabase:
    """A database in any of the session's catalogs, such as Hive, Iceberg, Delta or JDBC."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark = spark
        self._database = database

    def has(self, table: str) -> bool:
        return self._spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: str) -> DataFrame:
        return self._spark.table(self.sql_name(table))

    def sql_name(self, table: str) -> str:
        return f"{self._database}.{quote_identifier(table)}"

    def state_of(self, table: str) -> object:
        """Return a checksum of all rows, since catalogs have no common way to track changes."""
        self._spark.catalog.refreshTable(self.sql_name(table))
        df = self.read(table)
        # Sum the hashes in three chunks to avoid 64-bit overflow.
        hash_chunks = (
            shiftrightunsigned("hash", shift).bitwiseAND(2**22 - 1)
            for shift in (0, 22, 44)
        )
        hashes = df.select(_row_hash(df).alias("hash"))
        return tuple(hashes.agg(count("*"), *map(F.sum, hash_chunks)).first())


def _row_hash(df: DataFrame) -> Column:
    """Hash each row's values and null flags. Only nested values are serialized to JSON."""
    hash_inputs = []
    for field in df.schema:
        column = col(quote_identifier(field.name))
        dtype = field.dataType
        is_scalar = isinstance(dtype, AtomicType) and not isinstance(dtype, VariantType)
        hash_inputs += [
            column.isNull(),
            column if is_scalar else to_json(struct(column)),
        ]
    return xxhash64(*hash_inputs)


def locate(spark: SparkSession, source: str) -> SourceFolder | SourceDatabase:
    """Resolve ``catalog:<database>`` to a database and any other source to a directory."""
    if str(source).startswith(CATALOG_PREFIX):
        return SourceDatabase(spark, source.removeprefix(CATALOG_PREFIX))
    return SourceFolder(spark, source)
