"""Associations between diagnoses and transfusion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    struct,
    try_divide,
)

from wardstar.operators.joins import lookup_join
from wardstar.sources.selections import mark_transfused

DIAGNOSIS_KEY = ["icd_code", "icd_version"]


def _distinct_stay_diagnoses(diagnoses_icd: DataFrame) -> DataFrame:
    return (
        diagnoses_icd.dropna(subset=DIAGNOSIS_KEY)
        .select("hadm_id", *DIAGNOSIS_KEY)
        .distinct()
    )


def top_diagnoses_per_product(
    transfusions: DataFrame,
    diagnoses_icd: DataFrame,
    d_icd_diagnoses: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` diagnoses for each product, ranked by number of stays."""
    product_stays = transfusions.select("itemid", "hadm_id").distinct()
    totals = product_stays.groupBy("itemid").agg(
        count("hadm_id").alias("product_stays")
    )
    titles = d_icd_diagnoses.select(
        *DIAGNOSIS_KEY, col("long_title").alias("diagnosis_name")
    )
    rank_window = Window.partitionBy("itemid").orderBy(desc("stays"), *DIAGNOSIS_KEY)
    return (
        _distinct_stay_diagnoses(diagnoses_icd)
        .join(product_stays, "hadm_id")
        .groupBy("itemid", *DIAGNOSIS_KEY)
        .agg(count("*").alias("stays"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(totals, "itemid")
        .join(titles, DIAGNOSIS_KEY, "left")
        .withColumn("stay_share", col("stays") / col("product_stays"))
        .select(
            "itemid", "place", *DIAGNOSIS_KEY, "diagnosis_name", "stays", "stay_share"
        )
    )


def transfusion_risk(
    admissions: DataFrame, diagnoses_icd: DataFrame, transfusions: DataFrame
) -> DataFrame:
    """Compute each diagnosis's transfusion rate and relative risk versus stays without it."""
    population = mark_transfused(admissions.select("hadm_id"), transfusions)
    counts = [
        count("*").alias("stays"),
        count_if("transfused").alias("transfused_stays"),
    ]
    overall_counts = population.agg(struct(*counts)).scalar()
    rate_with_diagnosis = col("transfused_stays") / col("stays")
    rate_without_diagnosis = try_divide(
        col("overall.transfused_stays") - col("transfused_stays"),
        col("overall.stays") - col("stays"),
    )
    return (
        lookup_join(
            _distinct_stay_diagnoses(diagnoses_icd), population, ["hadm_id"], "inner"
        )
        .groupBy(*DIAGNOSIS_KEY)
        .agg(*counts)
        .withColumn("overall", overall_counts)
        .withColumn("transfused_share", rate_with_diagnosis)
        .withColumn(
            "relative_risk", try_divide(rate_with_diagnosis, rate_without_diagnosis)
        )
        .drop("overall")
    )
