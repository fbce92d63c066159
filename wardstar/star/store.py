"""Storage for a star schema table and its quarantined rows."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StringType

from wardstar.operators.joins import union_all
from wardstar.operators.time_sets import masks_with_duplicates
from wardstar.star.constraints import (
    REASONS_COLUMN,
    declared_columns,
    flag_violations,
    find_orphan_keys,
    find_duplicate_keys,
)
from wardstar.star.model import DATES, Table
from wardstar.storage.copies import copy_table
from wardstar.storage.files import COMPACT_PARQUET_OPTIONS, Folder
from wardstar.storage.quarantine import QuarantineOutput, write_with_quarantine
from wardstar.storage.tables import Version, VersionLog

# Column holding the rejected row as JSON, including values that failed to cast to the declared types.
ORIGINAL = "original"


class CheckedTable:
    """A validated table and its quarantine, written in one pass and committed by a single marker."""

    def __init__(self, spark: SparkSession, location: str, table: Table):
        self.spark = spark
        self.table = table
        self._versions = VersionLog(spark, location)

    def has(self, label: str) -> bool:
        return self._versions.labelled(label) is not None

    def _write(self, flagged_df: DataFrame, label: str, loaded_at: datetime) -> Version:
        version = self._versions.begin(label, full=self.table.primary_key is not None)
        is_rejected = col(REASONS_COLUMN).isNotNull()
        original_json = to_json(
            struct(*(name for name in flagged_df.columns if name != REASONS_COLUMN))
        )
        output_df = flagged_df.select(
            *declared_columns(flagged_df, self.table, loaded_at),
            REASONS_COLUMN,
            when(is_rejected, original_json).alias(ORIGINAL),
        )
        write_with_quarantine(output_df, is_rejected, version.path)
        return version

    def _write_as_accepted(
        self, df: DataFrame, label: str, loaded_at: datetime
    ) -> Version:
        version = self._versions.begin(label, full=True)
        output = QuarantineOutput(version.path)
        output_df = df.select(*declared_columns(df, self.table, loaded_at))
        output_df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(output.accepted)
        Folder(self.spark, output.quarantined).create()
        return version

    def load(
        self,
        df: DataFrame,
        label: str,
        loaded_at: datetime,
        parents: Mapping[Table, DataFrame] | None = None,
        get_dimension: Callable[[Table], DataFrame] | None = None,
    ) -> None:
        """Validate rows against all table constraints and write them under ``label``.

        The table is replaced if it has a primary key, and appended to otherwise.

        Foreign keys to ``parents`` are validated row by row. The primary key and the remaining
        foreign keys, whose tables come from ``get_dimension``, are validated optimistically after
        the write. Reading only the key columns is far cheaper than shuffling full rows. If a check
        fails, the data is rewritten with the invalid rows quarantined. All date dimension
        constraints are validated this way, so its files can be published unchanged.
        """
        table, parents = self.table, dict(parents or {})
        if table is DATES:
            version = self._write_as_accepted(df, label, loaded_at)
        else:
            version = self._write(flag_violations(df, table, parents), label, loaded_at)

        written_df = self.spark.read.schema(table.schema).parquet(
            QuarantineOutput(version.path).accepted
        )
        unchecked_tables = {
            field.references for field in table.foreign_keys
        }.difference(parents)
        deferred_parents = {
            parent: get_dimension(parent) for parent in unchecked_tables
        }
        violations = [
            find_orphan_keys(written_df, table, *parent)
            for parent in deferred_parents.items()
        ]
        duplicate_keys = (
            find_duplicate_keys(written_df, [table.primary_key])
            if table.primary_key
            else None
        )
        if table is DATES:
            violations.append(masks_with_duplicates(written_df, table.primary_key))
            violations.append(
                flag_violations(written_df, table).select(REASONS_COLUMN).dropna()
            )
        elif table.primary_key:
            violations.append(duplicate_keys)
        if violations and not union_all(violations).isEmpty():
            flagged_df = flag_violations(
                df, table, parents | deferred_parents, duplicate_keys
            )
            version = self._write(flagged_df, label, loaded_at)
        self._versions.commit(version)

    def writes(self) -> list[QuarantineOutput]:
        """Return the output directories of the table's current committed versions."""
        versions = self._versions.current()
        if not versions:
            raise FileNotFoundError(f"no table at {self._versions.folder.location}")
        return [QuarantineOutput(version.path) for version in versions]

    def accepted(self, label: str | None = None) -> DataFrame:
        """Return the accepted rows, optionally only those written under ``label``."""
        outputs = (
            [QuarantineOutput(self._versions.labelled(label).path)]
            if label
            else self.writes()
        )
        paths = (output.accepted for output in outputs)
        return self.spark.read.schema(self.table.schema).parquet(*paths)

    def quarantined(self) -> DataFrame:
        """Return the rejected rows, with the table's columns plus ``reasons`` and ``original``."""
        return self._with_reasons(*(output.quarantined for output in self.writes()))

    def copy_to(
        self, location: str, row_filter: Callable[[DataFrame], DataFrame] | None
    ) -> None:
        """Copy the table with an optional filter, preserving labels and quarantine status."""
        target_log = VersionLog(self.spark, location)
        for version in self._versions.current():
            source = QuarantineOutput(version.path)
            target = target_log.begin(version.label, full=version.full)
            df = self._with_reasons(source.accepted, source.quarantined)
            if row_filter and row_filter(df).count() < df.count():
                write_with_quarantine(
                    row_filter(df), col(REASONS_COLUMN).isNotNull(), target.path
                )
            else:
                copy_table(
                    self._with_reasons(source.accepted),
                    QuarantineOutput(target.path).accepted,
                )
                copy_table(
                    self._with_reasons(source.quarantined),
                    QuarantineOutput(target.path).quarantined,
                )
            target_log.commit(target)

    def _with_reasons(self, *paths: str) -> DataFrame:
        schema = self.table.schema.add(REASONS_COLUMN, StringType()).add(
            ORIGINAL, StringType()
        )
        return self.spark.read.schema(schema).parquet(*paths)
