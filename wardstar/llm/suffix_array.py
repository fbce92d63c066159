"""A suffix array with longest common prefixes (LCP), built by prefix doubling on DataFrames.

A suffix's *rank* is the number of suffixes that sort before it on the prefix compared so far. Each
round sorts the tied suffixes by the rank of the suffix that follows that prefix, which doubles the
prefix length (Manber and Myers, "Suffix arrays", SODA 1990). Equal keys are aggregated before
sorting, so even a symbol that makes up a third of the text does not cause task skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    count,
    lead,
    lit,
    min_by,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from wardstar.operators.scans import with_running_aggregates
from wardstar.storage.scratch import store


def get_block_bits(sequences: DataFrame) -> int:
    """Return the right shift that maps a rank to its block, for running aggregates over ranks.

    The block size and the block count are then both about the square root of the suffix count.
    """
    return (sequences.agg(F.sum(size("symbols"))).first()[0] or 0).bit_length() // 2


def build_suffix_array(
    sequences: DataFrame, direct: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Sort all suffixes of the ``(sequence, symbols)`` rows, whose symbols are serial ids.

    Returns two DataFrames. The first has each suffix's ``sequence``, ``offset``, ``length`` and
    ``rank``, where equal suffixes share their lowest rank. The second has each distinct ``rank``
    with its ``lcp``, the length of its common prefix with the previous rank. At most the last
    ``direct`` symbols of that prefix are compared element-wise. ``direct`` must be a power of two.
    """
    keyed = (
        sequences.withColumn("size", size("symbols"))
        .select("sequence", "size", posexplode("symbols").alias("offset", "key"))
        .selectExpr(
            "sequence", "offset", "size - offset AS length", "0L AS rank", "key"
        )
    )
    block_bits = get_block_bits(sequences)
    suffixes = store(_refine_ranks(keyed, 1, block_bits))
    ties_by_width = {}
    width = 1
    window = Window.partitionBy("sequence").orderBy("offset")
    while not suffixes.filter("tied").isEmpty():
        if width >= direct:
            ties_by_width[width] = suffixes.filter("tied").select(
                "sequence", "offset", "rank"
            )
        keyed = suffixes.withColumn("key", lead("rank", width, -1).over(window)).filter(
            "tied"
        )
        width *= 2
        suffixes = store(
            suffixes.filter("NOT tied").union(_refine_ranks(keyed, width, block_bits))
        )
    return suffixes.drop("tied"), _compute_lcp(
        sequences, suffixes, ties_by_width, direct
    )


def _refine_ranks(suffixes: DataFrame, width: int, block_bits: int) -> DataFrame:
    """Increase each suffix's rank by the number of suffixes with the same rank and a smaller key.

    A suffix stays ``tied`` if another shares its first ``width`` symbols.
    """
    key_counts = suffixes.groupBy("rank", "key").agg(count("*").alias("members"))
    block = shiftright("key", block_bits)
    aggregates = {"passed": (F.sum, "members")}
    rank_offsets = with_running_aggregates(
        key_counts, ["rank"], ["key"], block, aggregates, inclusive=False
    )
    rank = col("rank") + coalesce("passed", lit(0))
    is_tied = (col("members") > 1) & (col("length") >= width)
    return suffixes.join(rank_offsets, ["rank", "key"]).select(
        "sequence", "offset", "length", rank.alias("rank"), is_tied.alias("tied")
    )


def _compute_lcp(
    sequences: DataFrame,
    suffixes: DataFrame,
    ties_by_width: dict[int, DataFrame],
    direct: int,
) -> DataFrame:
    """Compute the LCP of each distinct rank with the previous one.

    Uses each round's ties, widest first, to skip matching symbols, then compares the rest directly.
    """
    # Equal suffixes have the same length, so each belongs to a different sequence.
    distinct_suffixes = suffixes.groupBy("rank").agg(
        count("*").alias("members"),
        F.min("sequence").alias("sequence"),
        min_by("offset", "sequence").alias("offset"),
    )
    position = struct("sequence", "offset")
    predecessors = distinct_suffixes.select(
        (col("rank") + col("members")).alias("rank"), position.alias("other")
    )
    pairs = distinct_suffixes.select("rank", position.alias("one"), lit(0).alias("lcp"))
    pairs = store(pairs.join(predecessors, "rank", "left"))
    for width in sorted(ties_by_width, reverse=True):
        step = when(col("at_one") == col("at_other"), width).otherwise(0)
        extended = _join_values_after_lcp(pairs, ties_by_width[width]).withColumn(
            "lcp", col("lcp") + step
        )
        pairs = store(extended.select(*pairs.columns))

    with_prefixes = _join_values_after_lcp(
        pairs, _extract_suffix_prefixes(sequences, direct)
    )
    matches = zip_with("at_one", "at_other", lambda left, right: left.eqNullSafe(right))
    remaining_lcp = coalesce(
        array_position(array_append(matches, False), False) - 1, lit(0)
    )
    return store(
        with_prefixes.select(
            "rank", (col("lcp") + remaining_lcp).cast("int").alias("lcp")
        )
    )


def _extract_suffix_prefixes(sequences: DataFrame, length: int) -> DataFrame:
    """Return each suffix's first ``length`` symbols, chunking sequences first to bound row size."""
    starts = sequence(lit(0), size("symbols"), lit(length))
    chunk_array = transform(
        starts, lambda start: F.slice("symbols", start + 1, 2 * length)
    )
    chunks = sequences.select(
        "sequence", posexplode(chunk_array).alias("number", "piece")
    )
    prefixes = transform(
        F.slice("piece", 1, length), lambda _, i: F.slice("piece", i + 1, length)
    )
    suffixes = chunks.select(
        "sequence", "number", posexplode(prefixes).alias("at", "symbols")
    )
    return suffixes.select("sequence", col("number") * length + col("at"), "symbols")


def _join_values_after_lcp(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join both sides of each pair to ``values`` at the offset just past the current ``lcp``."""
    join_keys = ["sequence", "offset"]
    for side in ("one", "other"):
        offset = col(f"{side}.offset") + col("lcp")
        keyed = pairs.select("*", f"{side}.sequence", offset.alias("offset"))
        pairs = keyed.join(
            values.toDF(*join_keys, f"at_{side}"), join_keys, "left"
        ).drop(*join_keys)
    return pairs
