"""Exact Jaccard set similarity self-join using prefix filtering.

With items sorted by ascending frequency, the first few items shared by two similar sets must appear
in the prefix of both. Each set is indexed by combinations of its prefix items (signatures), and
only sets that share a signature are compared (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Unlike single items, combinations of three rare items stay selective as
the number of sets grows over a fixed vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardstar.operators import pairs
from wardstar.operators.joins import lookup_join, hash_repartition, union_all
from wardstar.storage.scratch import materialize

# Maps signature depth (items per signature) to the maximum unmatched items allowed at that depth.
# Larger sets fall back to single items, which keeps the signature count linear in the set size.
_SIGNATURE_DEPTHS = {3: 10, 2: 50}


def find_similar_sets(
    memberships_df: DataFrame,
    basket_col: str,
    item_col: str,
    min_percent: int,
    min_size: int = 1,
    tile_rows: int = pairs.TILE_ROWS,
) -> DataFrame:
    """Find all basket pairs with a Jaccard similarity of at least ``min_percent`` percent.

    Returns ``basket_a < basket_b``, their ``shared`` item count and their ``similarity``.
    Baskets with fewer than ``min_size`` items are excluded, and identical baskets are deduplicated
    into one set before comparison. ``memberships_df`` must not contain duplicate rows.
    """
    items_df = memberships_df.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    items_by_frequency = sort_array(collect_list(struct("count", "item")))["item"]
    baskets_df = materialize(
        lookup_join(items_df, items_df.groupBy("item").count(), ["item"], "inner")
        .groupBy("basket")
        .agg(items_by_frequency.alias("items"))
        .filter(F.size("items") >= min_size)
    )
    sets_df = materialize(
        baskets_df.groupBy("items")
        .agg(F.min("basket").alias("set"), count("*").alias("copies"))
        .withColumn("tiles", pairs.tile_count("copies", tile_rows))
    )
    duplicate_sets_df = sets_df.filter("copies > 1")

    signatures_df = _generate_signatures(sets_df, min_percent, min_size)
    candidates_df = (
        pairs.tiled_self_join(signatures_df, "signature", "set", tile_rows)
        .filter(_meets_jaccard_threshold(least("at_most_a", "at_most_b"), min_percent))
        .select("set_a", "set_b")
        .distinct()
    )
    matches_df = union_all(
        [candidates_df, duplicate_sets_df.selectExpr("set AS set_a", "set AS set_b")]
    )
    for side in "ab":
        details_df = sets_df.select(
            *pairs.suffix_columns(["set", "items", "tiles"], side)
        )
        matches_df = lookup_join(matches_df, details_df, [f"set_{side}"], "inner")
        matches_df = matches_df.withColumn(f"size_{side}", F.size(f"items_{side}"))
    overlap = col("shared")
    matches_df = (
        matches_df.withColumn(
            "shared", F.size(array_intersect("items_a", "items_b")).cast("bigint")
        )
        .filter(_meets_jaccard_threshold(overlap, min_percent))
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
    )
    return _expand_to_basket_pairs(
        matches_df, lookup_join(baskets_df, duplicate_sets_df, ["items"], "inner")
    )


def _meets_jaccard_threshold(overlap: Column, min_percent: int) -> Column:
    return overlap * 100 >= (col("size_a") + col("size_b") - overlap) * min_percent


def _generate_signatures(
    sets_df: DataFrame, min_percent: int, min_size: int
) -> DataFrame:
    """Generate each set's signatures, with the maximum overlap of a pair first matched on each."""

    def min_overlap(size: Column) -> Column:
        return ceil(size * min_percent / 100).cast("int")

    def signature_depth(size: Column) -> Column:
        max_unmatched = size - min_overlap(size)
        depths = [
            when(max_unmatched <= limit, depth)
            for depth, limit in _SIGNATURE_DEPTHS.items()
        ]
        return least(coalesce(*depths, lit(1)), min_overlap(lit(min_size)))

    # Pairs match at the smaller set's depth, so emit every depth up to that of the smallest match.
    size = col("size")
    depth = col("depth")
    position = col("position")
    signatures_df = (
        sets_df.select("set", "items", F.size("items").alias("size"))
        .withColumn(
            "depth",
            explode(
                sequence(signature_depth(size), signature_depth(min_overlap(size)))
            ),
        )
        .withColumns({"position": lit(0), "signature": depth.cast("bigint")})
    )
    for step in range(1, max(_SIGNATURE_DEPTHS) + 1):
        next_positions = sequence(position + 1, size - min_overlap(size) + step)
        positions = when(depth >= step, next_positions).otherwise(array(position))
        signatures_df = signatures_df.withColumn(
            "position", explode(positions)
        ).withColumn("signature", xxhash64("signature", element_at("items", position)))
    return signatures_df.select(
        "signature", "set", "size", (depth + size - position).alias("at_most")
    )


def _expand_to_basket_pairs(
    matches_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    """Expand matching set pairs into basket pairs, partitioning the work by tile pair."""
    matches_df = matches_df.select(
        "set_a", "set_b", "tiles_a", "tiles_b", "shared", "similarity"
    )
    for side in "ab":
        matches_df = matches_df.withColumn(
            f"tile_{side}", pairs.explode_tiles(f"tiles_{side}")
        )
    matches_df = hash_repartition(matches_df, "set_a", "set_b", "tile_a", "tile_b")

    duplicates_df = duplicates_df.select(
        "set", pairs.tile_id("basket", "tiles").alias("tile"), "basket"
    )
    for side in "ab":
        members_df = duplicates_df.select(
            *pairs.suffix_columns(duplicates_df.columns, side)
        )
        matches_df = matches_df.join(
            members_df, [f"set_{side}", f"tile_{side}"], "left"
        )
    basket_a = coalesce("basket_a", "set_a")
    basket_b = coalesce("basket_b", "set_b")
    return matches_df.filter(
        (col("set_a") != col("set_b")) | (basket_a < basket_b)
    ).select(
        least(basket_a, basket_b).alias("basket_a"),
        greatest(basket_a, basket_b).alias("basket_b"),
        "shared",
        "similarity",
    )
