"""Erase withdrawn patients from the staged and published star schemas and the quarantine tables.

A layer retains earlier editions, closed loads and failed attempts, any of which may contain patient
data. The current data is therefore filtered and copied to locations that never held those patients.
This module deletes nothing: erasure is complete only once the owner deletes the old locations.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardstar.config import RED_CELLS
from wardstar.operators.counts import row_counts
from wardstar.operators.joins import materialize_and_broadcast_if_small, union_all
from wardstar.plans.warehouse import Part, Warehouse, write_edition
from wardstar.reports.usage import concept_code
from wardstar.session import map_concurrently
from wardstar.star import model
from wardstar.star.constraints import ConstraintViolation, find_orphan_keys
from wardstar.star.model import Table
from wardstar.star.store import CheckedTable
from wardstar.storage.files import Folder
from wardstar.storage.layers import Layer
from wardstar.storage.tables import Version, VersionLog

PATIENT_COLUMNS = {
    model.PATIENTS: "subject_id",
    model.ADMISSIONS: "subject_id",
    model.FACTS: "PATIENT_NUM",
}

# Full loads are stored at the staging layer's root, and each delivery in a subfolder.
_FULL_LOADS = ""

# Returns the rows of a table to retain.
RowFilter = Callable[[Table, DataFrame], DataFrame]


class StagedStar:
    """The current state of a staging layer: its latest closed load and its deliveries."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._runs = {
            subpath: run
            for subpath in (_FULL_LOADS, *Folder(spark, location).find("deliveries/*"))
            for run in VersionLog(spark, f"{location}/{subpath}").current()
        }
        if _FULL_LOADS not in self._runs:
            raise FileNotFoundError(f"no load has been closed at {location}")

    def accepted(self, table: Table) -> DataFrame:
        return union_all(
            checked_table.accepted() for checked_table in self._stores(table)
        )

    def quarantined(self, table: Table) -> DataFrame:
        return union_all(
            checked_table.quarantined() for checked_table in self._stores(table)
        )

    def copy_to(self, location: str, row_filter: RowFilter) -> "StagedStar":
        """Copy accepted and quarantined rows that pass ``row_filter``, preserving the layout.

        Data unaffected by the filter is copied as is.
        """

        def copy_table(target_version: Version, checked_table: CheckedTable) -> None:
            table_filter = (
                partial(row_filter, checked_table.table)
                if checked_table.table in PATIENT_COLUMNS
                else None
            )
            checked_table.copy_to(
                f"{target_version.path}/{checked_table.table.name}", table_filter
            )

        for subpath, run in self._runs.items():
            target_log = VersionLog(self.spark, f"{location}/{subpath}")
            target_version = target_log.begin(run.label, full=True)
            map_concurrently(
                self.spark,
                partial(copy_table, target_version),
                self._tables(run).values(),
            )
            target_log.commit(target_version)
        return StagedStar(self.spark, location)

    def register(self, layer: Layer) -> None:
        """Register the full load's tables in the layer's catalog."""
        layer.create(self.spark)
        for table, checked_table in self._tables(self._runs[_FULL_LOADS]).items():
            folders = [write.accepted for write in checked_table.writes()]
            layer.register_table(self.spark, table.name, table.schema, folders)

    def _tables(self, run: Version) -> dict[Table, CheckedTable]:
        existing_names = Folder(self.spark, run.path).find()
        return {
            table: CheckedTable(self.spark, f"{run.path}/{table.name}", table)
            for table in model.TABLES
            if table.name in existing_names
        }

    def _stores(self, table: Table) -> list[CheckedTable]:
        return [
            run_tables[table]
            for run_tables in map(self._tables, self._runs.values())
            if table in run_tables
        ]


def erase_patients(
    requests_df: DataFrame,
    staged_location: str,
    published_location: str,
    target_staging: Layer,
    target_warehouse: Layer,
    product: str = RED_CELLS,
) -> Warehouse:
    """Copy the staged and published data to empty layers, excluding each requested ``subject_id``.

    Removes the patients, their admissions, their facts and any other patient's facts recorded
    against those admissions, including quarantined rows. All other rows keep their keys and audit
    timestamps, even dates and concepts that only the erased patients referenced. The report is
    rebuilt from the remaining facts. Null, duplicate and unknown IDs are ignored, so the erasure is
    idempotent.

    Reuse the old layer names to repoint the catalog tables to the new locations. The raw sources
    and their views are not modified: a patient left in the sources reappears on the next load.

    Nothing is written unless the target layers are empty and outside the old locations, and the
    remaining facts satisfy all foreign key constraints.
    """
    spark = requests_df.sparkSession
    staged = StagedStar(spark, staged_location)
    published = Warehouse(spark, published_location)
    source_prefixes = tuple(
        f"{Folder(spark, location).location}/"
        for location in (staged_location, published_location)
    )
    for target in (
        Folder(spark, layer.location) for layer in (target_staging, target_warehouse)
    ):
        if target.find() or target.location.startswith(source_prefixes):
            raise FileExistsError(
                f"{target.location} must be empty, and outside the old locations"
            )

    admission_dfs = [
        published.dimension(model.ADMISSIONS),
        staged.accepted(model.ADMISSIONS),
        staged.quarantined(model.ADMISSIONS),
    ]
    row_filter = _build_erasure_filter(requests_df, union_all(admission_dfs))
    parts, unchanged_parts = _filter_published_parts(published, row_filter)
    _validate_foreign_keys(row_filter(model.FACTS, published.facts()), parts)
    concept_code(parts[model.CONCEPTS], product)

    new_staged = staged.copy_to(target_staging.location, row_filter)
    new_published = write_edition(
        spark, target_warehouse, "erasure", parts, {}, product, unchanged_parts
    )
    new_staged.register(target_staging)
    return new_published


def _build_erasure_filter(
    requests_df: DataFrame, admissions_df: DataFrame
) -> RowFilter:
    patients_df = materialize_and_broadcast_if_small(
        requests_df.select("subject_id").distinct()
    )
    encounters_df = (
        admissions_df.join(patients_df, "subject_id", "left_semi")
        .select("hadm_id")
        .distinct()
    )
    encounters_df = materialize_and_broadcast_if_small(
        encounters_df.toDF("ENCOUNTER_NUM")
    )

    def filter_rows(table: Table, df: DataFrame) -> DataFrame:
        filtered_df = df
        if patient_col := PATIENT_COLUMNS.get(table):
            filtered_df = filtered_df.join(
                patients_df.toDF(patient_col), patient_col, "left_anti"
            )
        if table is model.FACTS:
            filtered_df = filtered_df.join(encounters_df, "ENCOUNTER_NUM", "left_anti")
        return filtered_df.select(*df.columns)

    return filter_rows


def _filter_published_parts(
    published: Warehouse, row_filter: RowFilter
) -> tuple[dict[Part, DataFrame], list[Part]]:
    """Return the retained rows of each published part, and the list of unchanged parts."""
    source_dfs = {table: published.dimension(table) for table in model.DIMENSIONS}
    source_dfs |= {load: published.facts(load) for load in model.LOADS}

    def filter_part(part: Part) -> DataFrame:
        table = model.FACTS if part in model.LOADS else part
        df = source_dfs[part]
        filtered_df = row_filter(table, df)
        return (
            filtered_df
            if table in PATIENT_COLUMNS and filtered_df.count() < df.count()
            else df
        )

    parts = map_concurrently(published.spark, filter_part, source_dfs)
    return parts, [part for part, df in parts.items() if df is source_dfs[part]]


def _validate_foreign_keys(
    facts_df: DataFrame, dimensions: dict[Part, DataFrame]
) -> None:
    parents = {field.references for field in model.FACTS.foreign_keys}
    orphan_dfs = {
        f"the keys to {parent.name}": find_orphan_keys(
            facts_df, model.FACTS, parent, dimensions[parent]
        )
        for parent in parents
    }
    counts = dict(row_counts(orphan_dfs, "parent", "orphans").collect())
    if any(counts.values()):
        raise ConstraintViolation(counts)
