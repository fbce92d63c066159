"""Jobs that run all or part of the load in scratch layers and report on the output.

They dry-run a delivery without modifying the production warehouse, which is loaded by
:func:`wardstar.plans.load.run_load`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardstar.config import LoadConfig
from wardstar.operators.counts import create_literal_df, row_counts
from wardstar.plans.load import published_row_counts, run_load
from wardstar.plans.staging import StagedLoad
from wardstar.plans.warehouse import publish
from wardstar.reports import control_totals
from wardstar.sources.records import Records
from wardstar.star import facts, model, views
from wardstar.star.constraints import ConstraintViolation
from wardstar.storage.layers import Layer


def _create_scratch_layers(spark: SparkSession) -> tuple[Layer, Layer]:
    return Layer.scratch(spark, "staging"), Layer.scratch(spark, "warehouse")


def _stage_tables(spark: SparkSession, source: str, config: LoadConfig) -> StagedLoad:
    staged = StagedLoad(Records(spark, source), Layer.scratch(spark, "staging"), config)
    staged.build()
    return staged


def warehouse_etl(spark: SparkSession, source: str) -> DataFrame:
    """Run the full load and return row counts for the eight published tables and the report."""
    return published_row_counts(run_load(spark, source, *_create_scratch_layers(spark)))


def staging_build(spark: SparkSession, source: str) -> DataFrame:
    """Build the staging layer and list its catalog tables and views with row and column counts."""
    layer = Layer.scratch(spark, "staging")
    staged = StagedLoad(Records(spark, source), layer)
    staged.build()
    staged.register()
    staged.close()

    names = [table.name for table in model.TABLES] + list(views.VIEWS)
    catalog_dfs = {name: spark.table(layer.qualified(name)) for name in names}
    metadata = [
        {
            "object_name": name,
            "kind": layer.kind_of(spark, name),
            "column_count": len(df.columns),
        }
        for name, df in catalog_dfs.items()
    ]
    return (
        row_counts(catalog_dfs, "object_name", "row_count")
        .join(create_literal_df(spark, metadata), "object_name")
        .select("object_name", "kind", "row_count", "column_count")
    )


def observation_fact(spark: SparkSession, source: str) -> DataFrame:
    """Stage the validated facts and return them with keys resolved to care units and timestamps."""
    time_columns = Records(spark, source).present_time_columns
    staged = _stage_tables(spark, source, LoadConfig(time_columns=time_columns))
    facts_df, dates_df, providers_df = (
        staged.table(table).accepted()
        for table in (model.FACTS, model.DATES, model.PROVIDERS)
    )
    return facts.denormalize_facts(facts_df, dates_df, providers_df)


def quarantine_summary(spark: SparkSession, source: str) -> DataFrame:
    """Stage the star schema and count quarantined rows by table and reason for triage."""
    return _stage_tables(spark, source, LoadConfig()).violations_by_reason()


def warehouse_publish(spark: SparkSession, source: str) -> DataFrame:
    """Stage and publish the star schema, then compute fact control totals for every dimension."""
    staged = _stage_tables(spark, source, LoadConfig())
    return control_totals.by_dimension(
        publish(staged, Layer.scratch(spark, "warehouse"))
    )


def warehouse_restart(spark: SparkSession, source: str) -> DataFrame:
    """Interrupt a run after its first fact load, resume, and return control totals by encounter."""
    staging, warehouse = _create_scratch_layers(spark)
    interrupted_load = StagedLoad(Records(spark, source), staging)
    interrupted_load.stage_dimensions()
    interrupted_load.stage_facts([model.RESULT])
    return control_totals.by_encounter(run_load(spark, source, staging, warehouse))


def warehouse_strict_load(spark: SparkSession, source: str) -> DataFrame:
    """Run a load that fails on any invalid row; report violations per table and publish status."""
    try:
        run_load(spark, source, *_create_scratch_layers(spark), strict=True)
        violations, is_published = {}, True
    except ConstraintViolation as exc:
        violations, is_published = exc.counts, False
    rows = [
        {"table_name": table.name, "violations": violations.get(table.name, 0)}
        for table in model.TABLES
    ]
    return create_literal_df(spark, rows).withColumns(
        {"violations": col("violations").cast("bigint"), "published": lit(is_published)}
    )
