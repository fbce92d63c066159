"""Exact Jaccard self-join on word shingles, using T-occurrence search in a sharded inverted index.

1. Compute each shingle's document frequency. Shingles unique to one document cannot contribute to
   an overlap and are dropped. Documents with the same set size and the same remaining shingles are
   collapsed into one *node*.
2. Index each node in one shard of bounded size, co-located with similar nodes.
3. Apply prefix filtering: sufficiently similar sets share one of their rarest shingles (Xiao, Wang,
   Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008). Each node is
   routed as a query only to the shards that contain one of those shingles.
4. Compute the query's overlaps in each shard with DivideSkip. A task emits each node's link count
   and enough edges to preserve connectivity, never all pairs.

Counting the links in a very large family of near duplicates requires comparing all its pairs. When
only the connected components are needed, its nodes are first linked to a few *anchor* nodes in the
family, and nodes that are already connected are no longer routed to each other's shards.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from wardstar.llm import arrays, blocks, corpus
from wardstar.llm.blocks import answer, gather_reply_column, concat_message_column
from wardstar.llm.overlap_search import InvertedIndex
from wardstar.operators.components import connected_components
from wardstar.operators.joins import hint_if_small, lookup_join
from wardstar.storage.scratch import store, stored_briefly

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_SHINGLES_PER_COUNTER = 1_500_000
# Fixed load per node, added to its shingle count so that nodes per shard are also bounded.
_NODE_LOAD = 1000
# Ratio of query load to indexed load in each task.
_QUERY_SHARE = 2
# The extra anchor pass pays off for families split across more shards than this.
_ANCHORED_PARTS = 16

_PROFILES_SCHEMA = (
    "row long, document struct<doc_id: long, text_hash: long>, size long, twins binary,"
    " family long, shared binary, rarest array<long>, n_listed int"
)


@corpus.frees_shuffles
def find_near_duplicates(
    documents: DataFrame,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
    shard_load: int = 500_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Link all rows whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. Shingles are compared by 64-bit hash,
    and similarities use exact arithmetic. For each row, returns ``document``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ID in its connected component) and ``kept``.
    With ``count_links``, also returns ``n_links`` (the number of other rows it is similar to).

    A text shorter than ``shingle_words`` is a single shingle. A null text or one with no words has
    no shingles and no links. Duplicate rows link to each other. Exactly one row per component is
    marked ``kept``, and it has the smallest ID. Null IDs rank last, so ``component_id`` is null
    only if every ID in the component is null.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("need 0 < threshold <= 1 and shingle_words >= 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    profiles_df = _build_profiles(documents, ratio, shingle_words, block_bytes)
    doc_id = col("document.doc_id")
    sort_key = struct(doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), "row")
    profile_aggs = [
        first(c).alias(c) for c in ("size", "family", "shared", "rarest", "n_listed")
    ]
    nodes_df = store(
        profiles_df.filter("twins IS NOT NULL")
        .groupBy("twins")
        .agg(count("*").alias("copies"), F.min(sort_key).alias("best"), *profile_aggs)
        .withColumns(
            {"node": col("best.row"), "load": length("shared") / 8 + _NODE_LOAD}
        )
    )
    edges_df = store(_find_edges(nodes_df, ratio, shard_load, count_links))

    components_df = connected_components(
        edges_df.filter("other IS NOT NULL"), "node", "other"
    )
    labeled_df = store(
        nodes_df.select("twins", "node", "copies", "best")
        .join(
            edges_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    representatives_df = labeled_df.groupBy("component").agg(
        F.min("best").alias("leader")
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    decisions_df = lookup_join(labeled_df, representatives_df, ["component"])
    decisions_df = store(
        decisions_df.select("twins", "leader", n_links.alias("n_links"))
    )

    # Give rows that cannot match a unique join key, to avoid skewing them all into one task.
    join_key = coalesce("twins", col("row").cast("string").cast("binary"))
    result_df = profiles_df.select("row", "document", "size", join_key.alias("twins"))
    result_df = result_df.join(hint_if_small(decisions_df), "twins", "left").select(
        "document",
        "document.doc_id",
        col("size").alias("n_shingles"),
        coalesce("leader.doc_id", doc_id).alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce(col("leader.row") == col("row"), lit(True)).alias("kept"),
    )
    return result_df if count_links else result_df.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, preserving the input columns."""
    decisions_df = find_near_duplicates(documents, count_links=False, **options)
    return corpus.filter_by_decisions(documents, decisions_df)


def _build_profiles(
    documents: DataFrame, ratio: Fraction, width: int, block_bytes: int
) -> DataFrame:
    """Compute shingle document frequencies and materialize a search profile for each row."""
    block_schema = "stream binary, hashes binary, words long"
    encoded_df = blocks.encode_blocks(
        documents, corpus.document_key(), _encode_block, block_schema, block_bytes
    )
    with stored_briefly(encoded_df) as blocks_df:
        n_shards = (
            blocks_df.agg(F.sum("words")).first()[0] or 0
        ) // _SHINGLES_PER_COUNTER + 1

        def build_requests(block: dict) -> tuple[np.ndarray, dict]:
            slots = _hash_to_slots(_build_shingle_sets(block, width)[1], n_shards)
            slots, counts = np.unique(slots, return_counts=True)
            return slots >> 32, {
                "slot": slots.astype(np.int32),
                "count": counts.astype(np.int32),
            }

        streams_df = blocks_df.select("block", "stream", "hashes")
        requests_by_shard = blocks.ask(
            streams_df, build_requests, "slot array<int>, count array<int>"
        ).groupBy("shard")
        replies_df = requests_by_shard.applyInArrow(
            _bucket_document_frequencies,
            f"{blocks.ADDRESS_SCHEMA}, grade array<tinyint>",
        )
        with stored_briefly(replies_df) as stored_replies_df:
            profile_fn = partial(_profile_block, ratio, width, n_shards)
            return store(
                blocks.map_with_replies(
                    blocks_df, stored_replies_df, profile_fn, _PROFILES_SCHEMA
                )
            )


def _encode_block(rows: pa.RecordBatch) -> dict:
    lengths, tokens, vocabulary = arrays.tokenize_whitespace(rows["text"])
    hashes = arrays.hash_strings(vocabulary).tobytes()
    return {
        "stream": arrays.pack(lengths, tokens),
        "hashes": hashes,
        "words": len(tokens),
    }


def _build_shingle_sets(block: dict, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each document's shingle set and the concatenated sorted sets."""
    lengths, tokens = arrays.unpack(block["stream"])
    word_hashes = np.frombuffer(block["hashes"], np.int64)[tokens]
    word_hashes = np.insert(word_hashes, np.repeat(np.cumsum(lengths), width - 1), 0)
    hashes = word_hashes[: len(word_hashes) - width + 1].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : len(hashes) + offset]
    starts = arrays.lengths_to_offsets(lengths + width - 1)[:-1]
    ends = starts + np.maximum(lengths - width + 1, lengths > 0)
    sets = [
        arrays.distinct(hashes[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]
    return np.array([len(shingles) for shingles in sets], np.int64), np.concatenate(
        sets
    )


def _hash_to_slots(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each shingle to a counter slot: a shard ID and a 32-bit key within that shard.

    Occasional collisions are harmless, as they only overestimate a shingle's frequency.
    """
    return (shingles >> 32) % n_shards << 32 | shingles & 0xFFFFFFFF


def _bucket_document_frequencies(messages: pa.Table) -> pa.Table:
    """Reply with each slot's log-scale document frequency. Bucket 0 means exactly one document."""
    _, slot_indices = np.unique(
        concat_message_column(messages, "slot").to_numpy(), return_inverse=True
    )
    doc_freqs = np.bincount(
        slot_indices, concat_message_column(messages, "count").to_numpy()
    )
    return answer(
        messages, grade=np.ceil(2 * np.log2(doc_freqs)).astype(np.int8)[slot_indices]
    )


def _profile_block(
    ratio: Fraction, width: int, n_shards: int, block: dict, replies: pa.Table
) -> pa.Table:
    sizes, shingles = _build_shingle_sets(block, width)
    slots, slot_indices = np.unique(
        _hash_to_slots(shingles, n_shards), return_inverse=True
    )
    freq_buckets = gather_reply_column(replies, "grade", slots >> 32)[slot_indices]
    offsets = arrays.lengths_to_offsets(sizes)
    n_shared = np.diff(arrays.lengths_to_offsets(freq_buckets > 0)[offsets])
    row_ids = block["block"] + np.arange(len(sizes))

    profiles = [{}] * len(sizes)
    is_candidate = (sizes > 0) & (
        n_shared * ratio.denominator >= sizes * ratio.numerator
    )
    for index in np.flatnonzero(is_candidate):
        doc_slice = slice(offsets[index], offsets[index + 1])
        profiles[index] = _build_profile(
            int(row_ids[index]), shingles[doc_slice], freq_buckets[doc_slice], ratio
        )
    column_types = {
        "twins": pa.binary(),
        "family": pa.int64(),
        "shared": pa.binary(),
        "rarest": pa.list_(pa.int64()),
        "n_listed": pa.int32(),
    }
    columns = {
        name: pa.array([p.get(name) for p in profiles], column_types[name])
        for name in column_types
    }
    return pa.table(
        {"row": row_ids, "document": block["carried"], "size": sizes, **columns}
    )


def _build_profile(
    row: int, shingles: np.ndarray, freq_buckets: np.ndarray, ratio: Fraction
) -> dict:
    """Build the search profile for one shingle set.

    A smaller matching set must contain one of the ``rarest`` shingles (the probe prefix), and a
    larger one must contain one of the first ``n_listed`` of them (the index prefix). Rows with the
    same ``twins`` key link to each other and to the same other rows. ``family`` is the minimum
    shared shingle hash, which near duplicates usually have in common.
    """
    size = len(shingles)
    shared = shingles[freq_buckets > 0]
    min_overlap_smaller = math.ceil(size * ratio)
    min_overlap_larger = math.ceil(2 * size * ratio / (1 + ratio))
    by_frequency = shared[np.argsort(freq_buckets[freq_buckets > 0], kind="stable")]
    node_key = (
        shared.tobytes() if len(shared) >= min_overlap_larger else b"row %d" % row
    )
    return {
        "twins": xxhash.xxh3_128_digest(node_key, seed=size),
        "family": shared[0],
        "shared": shared.tobytes(),
        "rarest": by_frequency[: len(shared) - min_overlap_smaller + 1],
        "n_listed": max(len(shared) - min_overlap_larger + 1, 0),
    }


def _find_edges(
    nodes_df: DataFrame, ratio: Fraction, shard_load: int, count_links: bool
) -> DataFrame:
    """Return rows of ``node``, a partial ``links`` count and a nullable connected node ``other``."""
    node_meta_df = nodes_df.select(
        "node", "size", "load", "family", "rarest", "n_listed"
    )
    assignments_df = _assign_shards(node_meta_df, shard_load)
    search = partial(_search_shards, nodes_df, ratio, shard_load)
    if count_links or assignments_df.filter("anchor").isEmpty():
        return search(
            assignments_df,
            _build_probes(node_meta_df).join(
                _build_shard_directory(assignments_df), "shingle"
            ),
        )

    anchors_df = assignments_df.filter("anchor")
    candidates_df = _build_probes(node_meta_df).join(
        _build_shard_directory(anchors_df), "shingle"
    )
    anchor_edges_df = store(
        search(anchors_df, candidates_df, one_way=False).filter("other IS NOT NULL")
    )
    components_df = store(connected_components(anchor_edges_df, "node", "other"))
    family = when(col("component").isNull(), col("family")).otherwise(
        xxhash64("component")
    )
    node_meta_df = node_meta_df.join(components_df, "node", "left").withColumn(
        "family", family
    )
    assignments_df = _assign_shards(node_meta_df, shard_load).join(
        components_df, "node", "left"
    )
    return anchor_edges_df.union(
        search(
            assignments_df,
            _find_cross_component_candidates(node_meta_df, assignments_df),
        )
    )


def _num_splits(max_load: int) -> Column:
    return ceil(F.sum("load") / max_load).alias("parts")


def _split_id() -> Column:
    return pmod(xxhash64("node"), col("parts"))


def _assign_shards(node_meta_df: DataFrame, shard_load: int) -> DataFrame:
    """Materialize each node's index ``shard``, splitting large families across several shards."""
    n_shards = lit(
        math.ceil((node_meta_df.agg(F.sum("load")).first()[0] or 1) / shard_load)
    )
    family_splits_df = node_meta_df.groupBy("family").agg(_num_splits(shard_load // 2))
    return store(
        lookup_join(node_meta_df, family_splits_df, ["family"]).select(
            "node",
            "size",
            pmod(pmod("family", n_shards) + _split_id(), n_shards).alias("shard"),
            F.slice("rarest", 1, col("n_listed")).alias("listed"),
            ((col("parts") > _ANCHORED_PARTS) & (_split_id() == 0)).alias("anchor"),
        )
    )


def _build_shard_directory(assignments_df: DataFrame, *group_cols: str) -> DataFrame:
    """Map each index prefix shingle to its shards and the size range of its nodes in each."""
    return (
        assignments_df.select(
            explode("listed").alias("shingle"), "shard", "size", "node", *group_cols
        )
        .groupBy("shingle", "shard", *group_cols)
        .agg(
            F.min(struct("size", "node")).alias("least"), F.max("size").alias("largest")
        )
    )


def _build_probes(node_meta_df: DataFrame, *kept: str) -> DataFrame:
    return node_meta_df.select(
        "node", "size", "load", explode("rarest").alias("shingle"), *kept
    )


def _find_cross_component_candidates(
    node_meta_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Join probes to the shard directory, excluding pairs in the same ``component``.

    A post-join filter alone would still generate all pairs in a very large component, so the join
    key itself prevents each shingle's most frequent component from matching itself.
    """
    directory_df = store(_build_shard_directory(assignments_df, "component"))
    dominant_df = directory_df.groupBy("shingle").agg(
        mode("component", True).alias("prevailing")
    )
    is_dominant = coalesce(col("component") == col("prevailing"), lit(False))
    sides = when(is_dominant, lit([False])).otherwise(lit([False, True]))
    probes_df = lookup_join(
        _build_probes(node_meta_df, "component"), dominant_df, ["shingle"]
    )
    indexed_df = lookup_join(directory_df, dominant_df, ["shingle"]).withColumn(
        "side", is_dominant
    )
    return (
        probes_df.withColumn("side", explode(sides))
        .join(
            indexed_df.withColumnRenamed("component", "listed_component"),
            ["shingle", "side"],
        )
        .filter("(component = listed_component) IS NOT TRUE")
    )


def _search_shards(
    nodes_df: DataFrame,
    ratio: Fraction,
    shard_load: int,
    assignments_df: DataFrame,
    candidates_df: DataFrame,
    one_way: bool = True,
) -> DataFrame:
    """Query each shard with its candidate nodes, splitting large query loads across tasks.

    With ``one_way``, each link is found once, from the endpoint with the greater (size, node).
    """
    if one_way:
        candidates_df = candidates_df.filter(col("least") < struct("size", "node"))
    size_filter = col("largest") * ratio.denominator >= col("size") * ratio.numerator
    routes_df = store(
        candidates_df.filter(size_filter).select("node", "load", "shard").distinct()
    )
    shard_splits_df = hint_if_small(
        store(routes_df.groupBy("shard").agg(_num_splits(shard_load * _QUERY_SHARE)))
    )

    sets_df = nodes_df.select("node", "size", "copies", "shared")
    all_split_ids = explode(sequence(lit(0), col("parts") - 1))
    indexed, queries = (
        df.select("node", "shard")
        .join(shard_splits_df, "shard")
        .join(sets_df, "node")
        .select(
            "shard",
            split_id.alias("part"),
            *(col(name).alias(name) for name in sets_df.columns),
        )
        .groupBy("shard", "part")
        for df, split_id in ((assignments_df, all_split_ids), (routes_df, _split_id()))
    )
    search = partial(_search_shard, ratio, one_way)
    return indexed.cogroup(queries).applyInArrow(
        search, "node long, other long, links long"
    )


def _search_shard(
    ratio: Fraction, one_way: bool, indexed: pa.Table, queries: pa.Table
) -> pa.Table:
    indexed = indexed.sort_by([("size", "ascending"), ("node", "ascending")])
    nodes, sizes, copies = (
        indexed[name].to_numpy() for name in ("node", "size", "copies")
    )
    sort_keys = list(zip(sizes.tolist(), nodes.tolist(), strict=True))
    index = InvertedIndex(
        [np.frombuffer(buffer, np.int64) for buffer in indexed["shared"].to_pylist()]
    )

    # Indexed nodes with the same root are already connected by the edges emitted so far.
    roots, link_counts, rows = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), []
    for query in queries.to_pylist():
        size, node = query["size"], query["node"]
        start = bisect_left(sort_keys, (math.ceil(size * ratio),))
        stop = bisect_left(sort_keys, (size, node)) if one_way else len(sort_keys)
        if start >= stop:
            continue
        min_overlap = math.ceil((size + sort_keys[start][0]) * ratio / (1 + ratio))
        matches, overlaps = index.search(
            np.frombuffer(query["shared"], np.int64), min_overlap, start, stop
        )
        union_sizes = size + sizes[matches] - overlaps
        matches = matches[overlaps * ratio.denominator >= union_sizes * ratio.numerator]
        if len(matches):
            link_counts[matches] += query["copies"]
            matched_roots = arrays.distinct(roots[matches])
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
            rows.append((node, nodes[matched_roots[0]], copies[matches].sum()))
            rows += [(node, other, 0) for other in nodes[matched_roots[1:]]]
    rows += [(nodes[i], None, link_counts[i]) for i in np.flatnonzero(link_counts)]
    columns = [pa.array([row[i] for row in rows], pa.int64()) for i in range(3)]
    return pa.table(columns, ["node", "other", "links"])
