"""Fits phenotypes over *blocks* of whole stays, shuffling once rather than on every iteration.

An iteration needs only a stay's own rows and the model, which has one parameter per *member*, i.e.
per (diagnosis, phenotype) pair. The model is broadcast, each block updates its row weights, and
Spark sums the evidence across blocks to produce the next model.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, broadcast, inline, lit, pmod, xxhash64

from wardstar.storage.scratch import store

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 200_000

_BLOCK_SCHEMA = "layout binary, weights binary, members array<int>, evidence array<double>, moved double"
_ROW_SCHEMA = "hadm_id long, member int, weight double, seed double"


def fit(
    diagnoses: DataFrame,
    members: DataFrame,
    tolerance: float,
    max_iterations: int,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, bool]:
    """Return stay diagnoses with a ``weight`` and ``seed`` per phenotype, and a convergence flag.

    ``members`` holds each member's initial ``weight`` and must be small enough to broadcast.
    """
    spark = diagnoses.sparkSession
    model = members.toArrow().sort_by(
        [("diagnosis_cd", "ascending"), ("phenotype", "ascending")]
    )
    model = model.append_column(
        "member", pa.array(np.arange(len(model), dtype=np.int32))
    )
    member_lookup = broadcast(spark.createDataFrame(model.drop_columns("weight")))
    code_ids = _dictionary_encode(model["diagnosis_cd"])
    phenotype_ids = _dictionary_encode(model["phenotype"])
    members_bc = spark.sparkContext.broadcast(
        (phenotype_ids, model["weight"].to_numpy())
    )

    num_blocks = max(math.ceil(diagnoses.count() / block_rows), 1)
    blocks = store(
        diagnoses.join(member_lookup, "diagnosis_cd")
        .select(
            "hadm_id",
            "member",
            pmod(xxhash64("hadm_id"), lit(num_blocks)).alias("block"),
        )
        .repartition(2 * num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            lambda table: _initialize_block(members_bc, code_ids, table), _BLOCK_SCHEMA
        )
    )
    evidence = _aggregate_blocks(blocks, len(model))[0]
    converged = False
    for _ in range(max_iterations):
        phenotype_totals = _group_sums(phenotype_ids, evidence)
        profiles_bc = spark.sparkContext.broadcast(
            (evidence / phenotype_totals, phenotype_totals / evidence.sum())
        )
        next_blocks = store(
            blocks.mapInArrow(
                partial(_update_blocks, members_bc, profiles_bc), _BLOCK_SCHEMA
            )
        )
        profiles_bc.unpersist()
        evidence, max_delta = _aggregate_blocks(next_blocks, len(model))
        if converged := max_delta <= tolerance:
            break
        blocks = next_blocks
    attributions = blocks.mapInArrow(
        partial(_blocks_to_rows, members_bc), _ROW_SCHEMA
    ).join(member_lookup, "member")
    return (
        attributions.select("diagnosis_cd", "hadm_id", "phenotype", "weight", "seed"),
        converged,
    )


def _aggregate_blocks(blocks: DataFrame, members: int) -> tuple[np.ndarray, float]:
    """Return each member's total evidence and the largest change in any stay's phenotype share."""
    totals = (
        blocks.select(inline(arrays_zip("members", "evidence")), "moved")
        .groupBy("members")
        .agg(F.sum("evidence"), F.max("moved"))
    )
    member_ids, evidence, deltas = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    return np.bincount(member_ids, evidence, members), float(deltas.max(initial=0))


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return pc.dictionary_encode(values.combine_chunks(), "encode").indices.to_numpy()


def _group_sums(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the group total for each element of ``values``."""
    return np.bincount(group_ids, values)[group_ids]


def _normalize_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values / _group_sums(group_ids, values)


def _serialize_columns(**columns: np.ndarray | pa.ChunkedArray) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[bytes, pa.Table, np.ndarray]]:
    """Yield each block's serialized layout, deserialized layout and weights."""
    for batch in batches:
        for serialized in zip(batch["layout"], batch["weights"], strict=True):
            layout, weights = (
                pa.ipc.open_stream(payload.as_py()).read_all() for payload in serialized
            )
            yield serialized[0].as_py(), layout, weights["weight"].to_numpy()


def _decode_group_ids(layout: pa.Table, name: str) -> np.ndarray:
    return np.cumsum(layout[name].to_numpy(), dtype=np.int64)


def _build_block(
    layout: bytes,
    member_ids: np.ndarray,
    weight: np.ndarray,
    seed: np.ndarray,
    max_delta: float,
) -> dict:
    distinct_members = np.flatnonzero(np.bincount(member_ids)).astype(np.int32)
    return {
        "layout": [layout],
        "weights": [_serialize_columns(weight=weight)],
        "members": [distinct_members],
        "evidence": [np.bincount(member_ids, (weight + seed) / 2)[distinct_members]],
        "moved": [max_delta],
    }


def _initialize_block(
    members_bc: Broadcast, code_ids: np.ndarray, table: pa.Table
) -> pa.Table:
    """Build an initial block with group IDs by stay, (stay, diagnosis) and (stay, phenotype)."""
    phenotype_ids, initial_weights = members_bc.value
    table = table.sort_by([("hadm_id", "ascending"), ("member", "ascending")])
    stay_ids = _dictionary_encode(table["hadm_id"]).astype(np.int64)
    member_ids = table["member"].to_numpy()
    group_ids = {"stay": stay_ids}
    for name, keys in (("diagnosis", code_ids), ("in_stay", phenotype_ids)):
        group_ids[name] = np.unique(
            stay_ids * len(keys) + keys[member_ids], return_inverse=True
        )[1]
    # Delta-encode the group IDs, since deltas compress far better than the raw values.
    encoded_ids = {
        name: np.diff(ids, prepend=0).astype(np.int32)
        for name, ids in group_ids.items()
    }
    layout = _serialize_columns(
        hadm_id=table["hadm_id"].cast(pa.int64()), member=member_ids, **encoded_ids
    )
    seed = _normalize_by_group(group_ids["diagnosis"], initial_weights[member_ids])
    return pa.table(_build_block(layout, member_ids, seed, seed, 0.0))


def _update_blocks(
    members_bc: Broadcast, profiles_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (_, initial_weights), (likelihood, prevalence) = members_bc.value, profiles_bc.value
    for serialized_layout, layout, prev_weight in _deserialize_blocks(batches):
        stay_ids, stay_diagnosis_ids, stay_phenotype_ids = (
            _decode_group_ids(layout, n) for n in ("stay", "diagnosis", "in_stay")
        )
        member_ids = layout["member"].to_numpy()
        seed = _normalize_by_group(stay_diagnosis_ids, initial_weights[member_ids])
        evidence = (prev_weight + seed) / 2
        other_evidence = np.maximum(
            _group_sums(stay_phenotype_ids, evidence) - evidence, 0
        )
        weight = _normalize_by_group(
            stay_diagnosis_ids,
            likelihood[member_ids] * (other_evidence + prevalence[member_ids]),
        )
        deltas = _group_sums(stay_phenotype_ids, weight - prev_weight) / _group_sums(
            stay_ids, weight
        )
        yield pa.record_batch(
            _build_block(
                serialized_layout, member_ids, weight, seed, np.abs(deltas).max()
            )
        )


def _blocks_to_rows(
    members_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    _, initial_weights = members_bc.value
    for _, layout, weight in _deserialize_blocks(batches):
        seed = _normalize_by_group(
            _decode_group_ids(layout, "diagnosis"),
            initial_weights[layout["member"].to_numpy()],
        )
        keys = {name: layout[name] for name in ("hadm_id", "member")}
        yield from pa.table(keys | {"weight": weight, "seed": seed}).to_batches(10_000)
