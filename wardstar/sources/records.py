"""Reading and schema validation of a hospital's raw tables."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardstar.config import RED_CELLS
from wardstar.session import apply_defaults, map_concurrently
from wardstar.sources import schemas, selections
from wardstar.sources.conversion import ConversionPolicy
from wardstar.sources.locations import locate


class SchemaMismatch(ValueError):
    """A declared column is missing from a source table or is incompatible with its declared type."""


class Records:
    """The raw tables of one source, each read lazily and validated against its declared schema.

    Column types must match exactly unless a ``conversion`` policy is given.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        conversion: ConversionPolicy | None = None,
    ):
        self.spark = apply_defaults(spark)
        self.location = source
        self.source = locate(spark, source)
        self.conversion = conversion
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._read(table)
        return self._tables[table]

    def _read(self, table: str) -> DataFrame:
        # Passing the declared schema to the reader would silently fill missing columns with nulls.
        df = self.source.read(table)
        casts = self._retyped(table, df)
        loss_checks = {
            name: self.conversion.changed(name, *dtypes)
            for name, dtypes in casts.items()
        }
        if count_exprs := [
            f"count_if({sql}) AS `{name}`" for name, sql in loss_checks.items() if sql
        ]:
            lossy_counts = df.selectExpr(*count_exprs).first().asDict()
            if errors := [
                f"{count} of {name}" for name, count in lossy_counts.items() if count
            ]:
                raise SchemaMismatch(
                    f"{table}: converting would change {' and '.join(errors)}"
                )
        return df.selectExpr(*self._columns(table, casts))

    def _retyped(self, table: str, df: DataFrame) -> dict[str, tuple[str, str]]:
        """Validate the schema and return the (actual, declared) types of each column to cast."""
        actual_types = dict(df.dtypes)
        casts = {
            name: (actual_types.get(name, "missing"), declared_type)
            for name, declared_type in schemas.declared_columns(table).items()
            if actual_types.get(name) != declared_type
        }
        errors = [
            f"{name} should be {declared_type} but is {actual_type}"
            for name, (actual_type, declared_type) in casts.items()
            if not (
                self.conversion and self.conversion.allows(actual_type, declared_type)
            )
        ]
        if errors:
            raise SchemaMismatch(f"{table}: {'; '.join(errors)}")
        return casts

    def _columns(self, table: str, casts: dict[str, tuple[str, str]]) -> list[str]:
        select_exprs = {name: f"`{name}`" for name in schemas.declared_columns(table)}
        for name, dtypes in casts.items():
            select_exprs[name] = (
                f"{self.conversion.converted(name, *dtypes)} AS `{name}`"
            )
        return list(select_exprs.values())

    def as_sql(self, table: str) -> str:
        """Return a subquery that selects a table with its declared types, for use in a view."""
        select_exprs = self._columns(
            table, self._retyped(table, self.source.read(table))
        )
        return f"(SELECT {', '.join(select_exprs)} FROM {self.source.sql_name(table)})"

    def reopened(self) -> "Records":
        """Return a fresh reader for this source. Tables already open keep their file listings."""
        return Records(self.spark, self.location, self.conversion)

    def open(self, tables: Iterable[str]) -> dict[str, DataFrame]:
        """Open and validate tables concurrently, so that a job fails fast on an invalid one."""
        return map_concurrently(self.spark, self.__getitem__, tables)

    @cached_property
    def delivered(self) -> list[str]:
        """The names of all required tables and any optional tables present in the source."""
        optional_tables = [
            name for name in schemas.OPTIONAL_TABLES if self.source.has(name)
        ]
        return [*schemas.SOURCE_TABLES, *optional_tables]

    @cached_property
    def time_columns(self) -> dict[str, tuple[str, ...]]:
        """The date and timestamp columns of the ``delivered`` tables, keyed by table."""
        columns_by_table = {
            table: schemas.time_columns(table) for table in self.delivered
        }
        return {
            table: columns for table, columns in columns_by_table.items() if columns
        }

    @cached_property
    def present_time_columns(self) -> dict[str, tuple[str, ...]]:
        """``time_columns`` limited to existing tables, for jobs that allow missing required ones."""
        return {
            table: columns
            for table, columns in self.time_columns.items()
            if self.source.has(table)
        }

    @cached_property
    def transfusions(self) -> DataFrame:
        """All input events for blood items."""
        events = self["inputevents"]
        return selections.filter_events_by_items(
            events, selections.blood_items(self["d_items"], events)
        )

    @cached_property
    def red_cell_events(self) -> DataFrame:
        """All input events for items labelled as packed red cells."""
        items = selections.filter_items_by_label(self["d_items"], RED_CELLS)
        return selections.filter_events_by_items(self["inputevents"], items)
