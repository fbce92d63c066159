"""Connected components by randomised contraction.

Each iteration labels every node with the lowest-hash node among itself and its neighbours, and the
labels become the nodes of a smaller graph. Even a long path takes only a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from wardstar.operators.joins import broadcaster, lookup_join
from wardstar.storage.scratch import store


def symmetrize_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    """Return each edge in both directions as ``node`` and ``neighbour``, plus ``extra_cols``."""
    directed_edges = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    ]
    return edges.select(inline(array(*directed_edges)), *extra_cols)


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` that has an edge to its ``component``, identified by one of its nodes."""
    graph = store(symmetrize_edges(edges, src_col, dst_col))
    maybe_broadcast = broadcaster(graph)
    contractions = []
    while not graph.isEmpty():
        min_hash_node = F.min(
            least(
                _hash_priority("node", len(contractions)),
                _hash_priority("neighbour", len(contractions)),
            )
        )
        mapping = store(
            graph.groupBy("node").agg(min_hash_node["name"].alias("component"))
        )
        contractions.append(mapping)
        graph = _relabel_nodes(
            _relabel_nodes(graph, "node", maybe_broadcast(mapping)),
            "neighbour",
            maybe_broadcast(mapping),
        )
        graph = store(graph.filter("node != neighbour").distinct())

    if not contractions:
        return graph.withColumnRenamed("neighbour", "component")
    components = contractions.pop()
    for mapping in reversed(contractions):
        components = _relabel_nodes(mapping, "component", maybe_broadcast(components))
    return components


def _hash_priority(column: str, seed: int) -> Column:
    return struct(xxhash64(column, lit(seed)).alias("hash"), col(column).alias("name"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    joined = lookup_join(
        df, mapping.select("node", "component").toDF(column, "_group"), [column]
    )
    return joined.withColumn(column, coalesce("_group", column)).select(*df.columns)
