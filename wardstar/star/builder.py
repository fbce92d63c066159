"""Builds the star schema's dimensions and fact loads from the raw tables."""

from collections.abc import Callable, Hashable
from dataclasses import replace
from datetime import datetime, timezone
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from wardstar.config import LoadConfig
from wardstar.operators.joins import materialize_and_broadcast_if_small, union_all
from wardstar.session import map_concurrently, run_concurrently
from wardstar.sources import selections
from wardstar.sources.records import Records
from wardstar.sources.schemas import BUSINESS_TABLES
from wardstar.sources.spellings import TEXT_KEY_COLUMNS, unify_spellings
from wardstar.star import dimensions, facts, model
from wardstar.star.constraints import filter_valid_rows
from wardstar.star.model import Table

# These dimensions are far smaller than their source tables, so Spark overestimates their size.
# Materialize them before any join to base the broadcast decision on their actual size.
_CONDENSED = (model.CONCEPTS, model.PROVIDERS, model.PATIENTS)


class Star(Protocol):
    """Read interface for reports: a published warehouse or a :class:`StarBuilder` on raw tables."""

    def dimension(self, table: Table) -> DataFrame:
        """Return a dimension's valid rows."""

    def facts(self, *load_types: str) -> DataFrame:
        """Return the valid facts for the given load types (default: all three)."""


class StarBuilder:
    """Builds the star schema lazily, computing only what is requested and publishing no tables.

    Thread-safe: each DataFrame is built once, and concurrent callers block until it is ready.
    """

    def __init__(
        self,
        records: Records,
        config: LoadConfig = LoadConfig(),
        loaded_at: datetime | None = None,
    ):
        self.records = records
        self.config = config
        self.loaded_at = loaded_at or datetime.now(timezone.utc)
        self._derived: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        source_dir: str,
        *load_types: str,
        config: LoadConfig = LoadConfig(),
    ) -> "StarBuilder":
        """Create a builder for a source directory and prepare the given loads (default: all)."""
        records = Records(spark, source_dir)
        records.open(BUSINESS_TABLES)
        time_columns = config.time_columns or records.present_time_columns
        builder = cls(records, replace(config, time_columns=time_columns))
        run_concurrently(spark, builder.parents, lambda: builder.loads(*load_types))
        return builder

    def _once(self, key: Hashable, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(key, Lock()):
            if key not in self._derived:
                self._derived[key] = build()
            return self._derived[key]

    def source(self, table: str) -> DataFrame:
        """Return a raw table, with text key spellings normalized if configured."""
        if self.config.unify_spellings and table in TEXT_KEY_COLUMNS:
            return self._once(table, lambda: unify_spellings(self.records, table))
        return self.records[table]

    @property
    def blood_items(self) -> DataFrame:
        items = self.source("d_items")
        events = self.source("inputevents")
        keyword = self.config.blood_keyword
        return self._once(
            "blood items", lambda: selections.blood_items(items, events, keyword)
        )

    @property
    def transfusions(self) -> DataFrame:
        events = self.source("inputevents")
        return self._once(
            "transfusions",
            lambda: selections.filter_events_by_items(events, self.blood_items),
        )

    def time_values(self) -> DataFrame:
        """Return all values of the date dimension's source columns, including duplicates."""
        columns = self.config.time_columns or self.records.time_columns
        return dimensions.all_time_values(self.records.open(columns), columns)

    def dimension_candidates(self, table: Table) -> DataFrame:
        """Return a dimension's rows before constraint validation."""
        source, config = self.source, self.config
        match table:
            case model.ADMISSIONS:
                return dimensions.admissions_dim(source("admissions"))
            case model.PATIENTS:
                return dimensions.patients_dimension(
                    source("patients"), source("admissions")
                )
            case model.DATES:
                return dimensions.date_dimension(self.time_values(), config.rebasing)
            case model.DIAGNOSES:
                return dimensions.diagnoses_dimension(source("d_icd_diagnoses"))
            case model.PROVIDERS:
                return dimensions.provider_dimension(
                    source("transfers"), config.admit_event
                )
            case model.BLOOD_PRODUCTS:
                return self.blood_items
            case model.CONCEPTS:
                products = self.dimension(model.BLOOD_PRODUCTS)
                diagnoses = self.dimension(model.DIAGNOSES)
                return dimensions.concept_dimension(
                    products, diagnoses, source("omr"), config
                )
        raise ValueError(f"{table.name} is not a dimension")

    def dimension(self, table: Table) -> DataFrame:
        return self._once(table, lambda: self._accept(table))

    def _accept(self, table: Table) -> DataFrame:
        """Validate a dimension's candidate rows, assuming that source keys are unique."""
        valid_df = filter_valid_rows(
            self.dimension_candidates(table), table, self.loaded_at
        )
        return (
            materialize_and_broadcast_if_small(valid_df)
            if table in _CONDENSED
            else valid_df
        )

    def fact_candidates(self, load_type: str) -> DataFrame:
        """Return the facts for one load type before constraint validation."""
        builders = {
            model.RESULT: self._result_facts,
            model.DIAGNOSIS: self._diagnosis_facts,
            model.TRANSFUSION: lambda: facts.transfusion_facts(
                self.transfusions, self.units()
            ),
        }
        return self._once(load_type, builders[load_type])

    def _result_facts(self) -> DataFrame:
        sources = map(self.source, ("omr", "admissions", "transfers"))
        return facts.result_facts(
            *sources, self.dimension(model.PROVIDERS), self.config
        )

    def cohort(self) -> DataFrame:
        """Return the diagnosis rows to load as facts."""
        diagnoses_icd = self.source("diagnoses_icd")
        scope = self.config.cohort_scope
        return self._once(
            "cohort",
            lambda: facts.cohort_diagnoses(diagnoses_icd, self.transfusions, scope),
        )

    def _diagnosis_facts(self) -> DataFrame:
        cohort = self.cohort()
        stays = self.dimension(model.ADMISSIONS)
        diagnoses = self.dimension(model.DIAGNOSES)
        return facts.diagnosis_facts(cohort, self.units(), stays, diagnoses)

    def units(self) -> DataFrame:
        """Return the admit transfers with their provider keys."""
        providers = self.dimension(model.PROVIDERS)
        return facts.admitting_units(self.source("transfers"), providers, self.config)

    def loads(self, *load_types: str) -> dict[str, DataFrame]:
        """Return :meth:`fact_candidates` for each given load type (default: all three)."""
        load_types = load_types or model.LOADS
        return map_concurrently(self.records.spark, self.fact_candidates, load_types)

    def parents(self) -> dict[Table, DataFrame]:
        """Return the dimensions needed for foreign key checks on candidate facts.

        Provider keys are looked up in the provider dimension and date keys come from the date
        dimension's source columns, so those keys can be null but never orphaned.
        """
        tables = (model.ADMISSIONS, model.PATIENTS, model.CONCEPTS)
        return map_concurrently(self.records.spark, self.dimension, tables)

    def facts(self, *load_types: str) -> DataFrame:
        candidates = union_all(self.loads(*load_types).values())
        return filter_valid_rows(
            candidates, model.FACTS, self.loaded_at, self.parents()
        )
