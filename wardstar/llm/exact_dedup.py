"""Exact deduplication using a tree merge of sorted runs of digests.

Each partition sorts its digests into runs. In each round, ``fan_in`` nodes whose IDs differ in one
digit exchange runs and merge the ones they receive. A plain binomial tree would collect all digests
at its root, so the nodes also partition the digests by one more digit per round. This overlays one
binomial tree per digest range and keeps the load per node constant at every level.

Each merge keeps one entry per text, with the smallest identifier and the copy count. A text with a
billion copies therefore costs a node only ``fan_in`` entries. No text is shuffled.
"""

from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from wardstar.llm import arrays, corpus
from wardstar.operators.joins import hint_if_small
from wardstar.storage.scratch import store

# Big-endian so that a bytewise sort orders entries by fingerprint, then by identifier.
ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "V44"),
        ("no_id", "u1"),
        ("order", ">u8"),
        ("row", ">i8"),
        ("copies", ">i8"),
    ]
)
# XORing IDs with the mask makes the preferred ID sort first as an unsigned integer.
_ORDER_XOR_MASKS = {"smallest": np.uint64(2**63), "largest": np.uint64(2**63 - 1)}
_RUNS_SCHEMA = "node long, run binary"
_GROUPS_SCHEMA = "fingerprint binary, keep_id long, keep_row long, group_size long"


def find_exact_duplicates(
    documents: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    ignore_case: bool = False,
    run_entries: int = 2**13,
    fan_in: int = 16,
) -> DataFrame:
    """Group rows by identical text and report, for every row, which row of its group to keep.

    Returns ``document``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    With ``ignore_case``, A-Z are lowercased first. Entries with equal SHA-256 digests are merged
    only if their lengths and an independent checksum also match. Each node holds at most about
    ``run_entries`` entries. ``fan_in`` must be a power of two.

    Null text is treated as empty. Null IDs rank last. Exactly one row per group is marked ``kept``,
    even if several rows share the selected ID.
    """
    if keep not in _ORDER_XOR_MASKS or fan_in < 2 or fan_in & (fan_in - 1):
        raise ValueError("keep is 'smallest' or 'largest', and fan_in a power of two")
    text = corpus.ascii_lower(corpus.text()) if ignore_case else corpus.text()
    normalized_df = documents.select(
        corpus.document_key().alias("document"), text.cast("binary").alias("data")
    )
    fingerprint = concat(
        sha2("data", 256),
        lpad(F.hex(length("data")), 8, "0"),
        lpad(F.hex(xxhash64("data")), 16, "0"),
    )
    fingerprints_df = store(
        normalized_df.select(
            "document",
            unhex(fingerprint).alias("fingerprint"),
            monotonically_increasing_id().alias("row"),
        )
    )
    groups_df = store(
        _merge_tree(fingerprints_df, _ORDER_XOR_MASKS[keep], run_entries, fan_in)
    )

    is_unique = col("group_size").isNull()
    return fingerprints_df.join(hint_if_small(groups_df), "fingerprint", "left").select(
        "document",
        "document.doc_id",
        when(is_unique, col("document.doc_id"))
        .otherwise(col("keep_id"))
        .alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (is_unique | (col("row") == col("keep_row"))).alias("kept"),
        lower(F.hex(substring("fingerprint", 1, 32))).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, preserving the input columns."""
    decisions_df = find_exact_duplicates(documents, **options)
    return corpus.filter_by_decisions(documents, decisions_df.filter("group_size > 1"))


def merge_runs(runs: Sequence[bytes]) -> np.ndarray:
    """Merge runs, keeping the smallest entry per fingerprint and summing the copy counts."""
    # NumPy's stable sort is a natural merge sort: it detects presorted runs and just merges them.
    merged = np.sort(
        np.frombuffer(b"".join(runs), f"S{ENTRY_DTYPE.itemsize}"), kind="stable"
    ).view(ENTRY_DTYPE)
    group_starts = np.flatnonzero(arrays.mark_run_starts(merged["fingerprint"]))
    deduplicated = merged[group_starts]
    deduplicated["copies"] = np.add.reduceat(merged["copies"], group_starts)
    return deduplicated


def _merge_tree(
    fingerprints_df: DataFrame, xor_mask: np.uint64, run_entries: int, fan_in: int
) -> DataFrame:
    """Return the row to keep and the group size for each group of two or more rows."""
    node_bits = max((fingerprints_df.count() // run_entries).bit_length(), 1)
    digit_bits = fan_in.bit_length() - 1
    digit_masks = [
        (1 << end_bit) - (1 << max(end_bit - digit_bits, 0))
        for end_bit in range(node_bits, 0, -digit_bits)
    ]

    def build_initial_runs(batches):
        for batch in batches:
            for start in range(0, len(batch), run_entries):
                run = merge_runs(
                    [
                        _build_entries(
                            batch.slice(start, run_entries), xor_mask
                        ).tobytes()
                    ]
                )
                node_id = np.random.default_rng(int(run["row"].min())).integers(
                    1 << node_bits
                )
                yield from _partition_run(
                    run, int(node_id), node_bits, digit_masks[0]
                ).to_batches()

    runs_df = fingerprints_df.select(
        "fingerprint", "document.doc_id", "row"
    ).mapInArrow(build_initial_runs, _RUNS_SCHEMA)
    for digit_mask in digit_masks[1:]:
        runs_df = _merge_round(runs_df, node_bits, digit_mask)
    return runs_df.groupBy("node").applyInArrow(
        lambda runs: _finalize_groups(xor_mask, runs), _GROUPS_SCHEMA
    )


def _build_entries(batch: pa.RecordBatch, xor_mask: np.uint64) -> np.ndarray:
    entries = np.empty(len(batch), ENTRY_DTYPE)
    fingerprints = b"".join(batch["fingerprint"].to_numpy(zero_copy_only=False))
    entries["fingerprint"] = np.frombuffer(fingerprints, ENTRY_DTYPE["fingerprint"])
    entries["no_id"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    entries["order"] = (
        batch["doc_id"].fill_null(0).to_numpy().view(np.uint64) ^ xor_mask
    )
    entries["row"] = batch["row"].to_numpy()
    entries["copies"] = 1
    return entries


def _partition_run(
    run: np.ndarray, node_id: int, node_bits: int, digit_mask: int
) -> pa.Table:
    """Partition a run by one digest digit, which replaces that digit in the target node's ID."""
    prefixes = np.ndarray(
        len(run), ">u8", run, strides=ENTRY_DTYPE.itemsize
    ) >> np.uint64(64 - node_bits)
    target_nodes = prefixes.astype(np.int64) & digit_mask | node_id & ~digit_mask
    starts = np.flatnonzero(arrays.mark_run_starts(target_nodes))
    chunks = [chunk.tobytes() for chunk in np.split(run, starts[1:])]
    return pa.table({"node": target_nodes[starts], "run": chunks})


def _merge_round(runs_df: DataFrame, node_bits: int, digit_mask: int) -> DataFrame:
    def merge(runs: pa.Table) -> pa.Table:
        return _partition_run(
            merge_runs(runs["run"].to_pylist()),
            runs["node"][0].as_py(),
            node_bits,
            digit_mask,
        )

    return runs_df.groupBy("node").applyInArrow(merge, _RUNS_SCHEMA)


def _finalize_groups(xor_mask: np.uint64, runs: pa.Table) -> pa.Table:
    groups = merge_runs(runs["run"].to_pylist())
    groups = groups[groups["copies"] > 1]
    ids = (groups["order"] ^ xor_mask).view(np.int64)
    return pa.table(
        {
            "fingerprint": pa.array(groups["fingerprint"].tolist(), pa.binary()),
            "keep_id": pa.array(ids, mask=groups["no_id"] == 1),
            "keep_row": groups["row"].astype(np.int64),
            "group_size": groups["copies"].astype(np.int64),
        }
    )
