"""Item co-occurrence counts, with large baskets pruned, counted separately or split into tiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from wardstar.operators.joins import (
    materialize_and_broadcast_if_small,
    lookup_join,
    hash_repartition,
)
from wardstar.storage.scratch import materialize

TILE_ROWS = 512


def tile_count(row_count: Column | str, tile_rows: int) -> Column:
    return ceil(try_divide(row_count, lit(tile_rows)))


def tile_id(member_col: str, tile_count_col: str) -> Column:
    return pmod(xxhash64(member_col), tile_count_col)


def explode_tiles(tile_count_col: str) -> Column:
    return explode(sequence(lit(0), col(tile_count_col) - 1))


def suffix_columns(columns: Sequence[str], suffix: str) -> list[Column]:
    return [col(name).alias(f"{name}_{suffix}") for name in columns]


def tiled_self_join(
    df: DataFrame, group_col: str, member_col: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Join each row (suffix ``_a``) to the rows in its group with a greater ``member_col`` (``_b``).

    Large groups are split into tiles that are joined pairwise, so the work is spread across the
    cluster and no task holds more than two tiles of a group. Callers should prune the input first.
    """
    group_sizes = df.groupBy(group_col).count().filter("count > 1")
    tile_counts = group_sizes.select(
        group_col, tile_count("count", tile_rows).alias("_tiles")
    )
    rows_with_tile_counts = materialize(
        lookup_join(df, tile_counts, [group_col], "inner")
    )
    payload_cols = [name for name in df.columns if name != group_col]
    join_keys = [group_col, "_tile_a", "_tile_b"]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        replicated = rows_with_tile_counts.select(
            group_col,
            tile_id(member_col, "_tiles").alias(f"_tile_{suffix}"),
            explode_tiles("_tiles").alias(f"_tile_{other_suffix}"),
            *suffix_columns(payload_cols, suffix),
        )
        return hash_repartition(replicated, *join_keys)

    joined = build_join_side("a", "b").join(build_join_side("b", "a"), join_keys)
    return joined.filter(col(f"{member_col}_a") < col(f"{member_col}_b")).drop(
        *join_keys
    )


def cooccurrences(
    basket_items: DataFrame,
    basket_col: str,
    item_col: str,
    min_support_count: int,
    min_jaccard_percent: int = 0,
) -> DataFrame:
    """Compute exact co-occurrence counts for item pairs meeting the support and Jaccard thresholds.

    Returns pairs with ``item_a < item_b``, their ``shared`` basket count, and the per-item counts
    ``baskets_a`` and ``baskets_b``. ``basket_items`` must have no duplicate rows.

    Three optimisations keep the join small. Infrequent items are pruned. Given a Jaccard threshold,
    so are pairs of items with very different frequencies. Finally, every qualifying pair occurs in
    at least one basket outside the ``min_support_count - 1`` largest, so those are excluded from
    the join and added to the counts afterwards using a per-item bitmask.
    """
    df = basket_items.select(
        col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    baskets_by_size = df.groupBy("basket").count().orderBy(desc("count"), "basket")
    largest_baskets = [
        row["basket"] for row in baskets_by_size.take(min(min_support_count - 1, 62))
    ]
    bit_cases = [
        when(col("basket") == basket_id, 1 << index)
        for index, basket_id in enumerate(largest_baskets)
    ]
    basket_bit = coalesce(*bit_cases, lit(0))

    frequent_items = (
        df.groupBy("item")
        .agg(count("*").alias("baskets"), bit_or(basket_bit).alias("mask"))
        .filter(col("baskets") >= min_support_count)
    )
    pruned = df.filter(basket_bit == 0).join(
        materialize_and_broadcast_if_small(frequent_items), "item"
    )
    frequencies = col("baskets_a"), col("baskets_b")
    shared_count = col("shared")
    return (
        tiled_self_join(pruned, "basket", "item")
        .filter(
            least(*frequencies) * 100 >= greatest(*frequencies) * min_jaccard_percent
        )
        .groupBy("item_a", "item_b", *frequencies)
        .agg((count("*") + F.max(expr("bit_count(mask_a & mask_b)"))).alias("shared"))
        .filter(shared_count >= min_support_count)
        .filter(
            shared_count * 100
            >= (sum(frequencies) - shared_count) * min_jaccard_percent
        )
    )
