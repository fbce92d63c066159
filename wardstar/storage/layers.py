"""Catalog databases that expose stored tables to SQL queries."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardstar.storage.files import Folder
from wardstar.storage.scratch import create_scratch_dir


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class Layer:
    """A directory of tables and the name of the catalog database they are registered in."""

    name: str
    location: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Layer":
        """Return an isolated, uniquely named layer for a one-off run."""
        return cls(
            f"{prefix}_{uuid.uuid4().hex[:12]}", create_scratch_dir(spark, prefix)
        )

    def qualified(self, name: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"

    def create(self, spark: SparkSession) -> None:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION :location",
            args={"location": Folder(spark, self.location).location},
        )

    def register_table(
        self, spark: SparkSession, name: str, schema: StructType, paths: Sequence[str]
    ) -> None:
        """Create an external table over ``paths``, or update its location if it already exists."""
        table, location = self.qualified(name), paths[0]
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(
                table, path=location, source="parquet", schema=schema
            )
        if len(paths) > 1:
            # A table can have only one location, so combine the paths into a glob pattern.
            parent = commonprefix(paths).rpartition("/")[0]
            alternatives = ",".join(path.removeprefix(f"{parent}/") for path in paths)
            location = f"{parent}/{{{alternatives}}}"
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION :location", args={"location": location}
        )

    def register_view(self, spark: SparkSession, name: str, query: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def kind_of(self, spark: SparkSession, name: str) -> str:
        """Return the type of the named catalog object: ``table`` or ``view``."""
        is_view = spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
        return "view" if is_view else "table"
