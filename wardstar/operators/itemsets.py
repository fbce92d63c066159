"""Level-wise frequent itemset mining with a maximum itemset size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    sequence,
    sort_array,
)

from wardstar.operators.joins import hint_if_small, hash_repartition, union_all
from wardstar.storage.scratch import materialize


def frequent_itemsets(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support_count: int,
    max_size: int,
) -> DataFrame:
    """Find all itemsets of up to ``max_size`` items in at least ``min_support_count`` baskets.

    Returns the sorted ``items`` and their exact support count as ``baskets``. ``basket_items`` must
    have no duplicate rows.

    Only frequent itemsets are extended within each basket, and only partial counts are shuffled.
    MLlib's FP-growth has no size limit, so a few identical baskets of 40 items would make it
    enumerate 2^40 itemsets.
    """
    itemsets_by_size = []

    def record_and_filter_frequent(
        candidates: DataFrame, item_cols: list[str]
    ) -> DataFrame:
        support_counts = candidates.groupBy(*item_cols).agg(
            F.sum("copies").alias("baskets")
        )
        frequent = materialize(
            support_counts.filter(col("baskets") >= min_support_count)
        )
        itemsets_by_size.append(
            frequent.select(array(*item_cols).alias("items"), "baskets")
        )
        return candidates.join(hint_if_small(frequent), item_cols, "left_semi")

    singletons = basket_items.select(
        basket_col, col(item_col).alias("item_1"), lit(1).alias("copies")
    )
    baskets = (
        record_and_filter_frequent(singletons, ["item_1"])
        .groupBy(basket_col)
        .agg(sort_array(collect_list("item_1")).alias("content"))
        .groupBy("content")
        .agg(count("*").alias("copies"))
    )
    candidates = materialize(hash_repartition(baskets, "content")).withColumn(
        "position", lit(0)
    )

    item_cols = []
    position = col("position")
    basket_size = F.size("content")
    for size in range(1, max_size + 1):
        item_cols.append(f"item_{size}")
        candidates = (
            candidates.filter(position < basket_size)
            .withColumn("position", explode(sequence(position + 1, basket_size)))
            .withColumn(item_cols[-1], element_at("content", position))
        )
        if size > 1:
            candidates = record_and_filter_frequent(candidates, item_cols)
    return union_all(itemsets_by_size)
