"""Report jobs that run directly on raw tables, building only the required part of the star schema.

To report on a published star schema, pass a :class:`wardstar.plans.warehouse.Warehouse` to the
same report functions.
"""

from pyspark.sql import DataFrame, SparkSession

from wardstar.reports import cohorts, usage
from wardstar.sources.records import Records
from wardstar.star.builder import StarBuilder
from wardstar.star.model import PATIENTS, TRANSFUSION


def product_usage_report(spark: SparkSession, source: str) -> DataFrame:
    """Report packed red cell transfusions, volume and hours per stay, highest usage first."""
    return usage.product_usage_report(StarBuilder.over(spark, source, TRANSFUSION))


def product_usage_elapsed(spark: SparkSession, source: str) -> DataFrame:
    """Report usage per product and stay, comparing actual hours with those distorted by rebasing."""
    return usage.product_usage_elapsed(StarBuilder.over(spark, source, TRANSFUSION))


def product_calendar_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Report product usage by real month, with subtotals by quarter, half-year, year and product."""
    return usage.product_calendar_rollup(StarBuilder.over(spark, source, TRANSFUSION))


def unit_weekday_hour_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report transfusions by admitting unit, weekday and hour, for blood bank staffing."""
    return usage.unit_weekday_hour_profile(StarBuilder.over(spark, source, TRANSFUSION))


def encounter_summary(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize the star schema to one row per stay for analysis."""
    return cohorts.encounter_summary(StarBuilder.over(spark, source))


def concept_path_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Count concepts, facts and patients under each node of the concept hierarchy."""
    return cohorts.concept_path_rollup(StarBuilder.over(spark, source))


def cohort_selection(spark: SparkSession, source: str) -> DataFrame:
    """Select the cohort of patients with a stay that has red cells and bleeding but no platelets."""
    return cohorts.cohort_selection(StarBuilder.over(spark, source))


def demographic_transfusion_cube(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of patients ever transfused, cubed by gender, ethnicity and insurance."""
    star = StarBuilder(Records(spark, source))
    return cohorts.demographic_transfusion_cube(
        star.dimension(PATIENTS), star.transfusions
    )
