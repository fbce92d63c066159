"""Joins a corpus to a word or n-gram table without exploding it to one Spark row per word.

Texts are encoded in *blocks*, each a single Spark row holding several megabytes of text. To look
up its distinct keys, a block sends each *shard* of the key space one request row with that shard's
keys. The shard replies with values in the same order, and the replies are joined back to the block.

A shard receives each key at most once per block, regardless of frequency. Nothing is broadcast.

A column of non-negative integers may be declared ``binary`` instead of as an array. It is then
*packed*, which reduces shuffle size and lets Spark copy it without per-element conversion.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, monotonically_increasing_id
from pyspark.sql.types import BinaryType, StructType

from wardstar.llm import corpus
from wardstar.llm.arrays import (
    mark_run_starts,
    rebatch_by_size,
    lists_of,
    pack_lists,
    unpack_lengths,
    unpack_lists,
)

BLOCK_BYTES = 12 * 2**20
ADDRESS_SCHEMA = "block long, shard long"


def encode_blocks(
    documents: DataFrame,
    carried: Column,
    encode: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Return one row per block, with the output of ``encode`` and a list of ``carried`` values.

    ``block`` is the generated id of the block's first row. Block boundaries and ids depend on read
    order, so materialize the result before reusing it.
    """
    df = documents.select(
        monotonically_increasing_id().alias("row"),
        carried.alias("carried"),
        make_valid_utf8(corpus.text()).alias("text"),
    )

    def encode_partition(batches):
        for chunk in rebatch_by_size(batches, block_bytes):
            header = {
                "block": chunk["row"][:1],
                "carried": lists_of([len(chunk)], chunk["carried"]),
            }
            yield pa.record_batch(
                header | {name: [value] for name, value in encode(chunk).items()}
            )

    carried_type = df.schema["carried"].dataType.simpleString()
    return df.mapInArrow(
        encode_partition, f"block long, carried array<{carried_type}>, {schema}"
    )


def ask(
    blocks: DataFrame,
    build_requests: Callable[[dict], tuple[np.ndarray, dict]],
    schema: str,
) -> DataFrame:
    """Partition each block's keys into one request row per shard.

    ``build_requests`` takes a block and returns each key's shard and the payload columns.
    """
    packed = {
        field.name
        for field in StructType.fromDDL(schema)
        if field.dataType == BinaryType()
    }

    def emit_requests(batches):
        for batch in batches:
            for index in range(len(batch)):
                block = first_row(batch.slice(index, 1))
                shards, columns = build_requests(block)
                order = _argsort_by_shard(shards)
                starts = np.flatnonzero(mark_run_starts(shards[order]))
                lengths = np.diff(starts, append=len(order))
                address = {
                    "block": np.full(len(starts), block["block"], np.int64),
                    "shard": shards[order[starts]].astype(np.int64),
                }
                payload = {
                    name: (pack_lists if name in packed else lists_of)(
                        lengths, col.take(order)
                    )
                    for name, col in columns.items()
                }
                yield pa.record_batch(address | payload)

    return blocks.mapInArrow(emit_requests, f"{ADDRESS_SCHEMA}, {schema}")


def concat_message_column(messages: pa.Table, name: str) -> pa.Array:
    """Concatenate one column of a shard's or block's messages into a flat array."""
    if not pa.types.is_nested(messages[name].type):
        return pa.array(unpack_lists(messages[name]))
    return pc.list_flatten(messages[name]).combine_chunks()


def answer(messages: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Build a shard's replies from one value per key, in :func:`concat_message_column` order."""
    lengths = pc.list_value_length(messages.columns[-1]).to_numpy()
    address = {name: messages[name].combine_chunks() for name in ("block", "shard")}
    return pa.table(
        address | {name: lists_of(lengths, col) for name, col in columns.items()}
    )


def answer_packed(messages: pa.Table, **columns: np.ndarray) -> pa.Table:
    """Like :func:`answer`, but for packed requests and replies."""
    lengths = unpack_lengths(messages.columns[-1])
    address = {name: messages[name].combine_chunks() for name in ("block", "shard")}
    return pa.table(
        address | {name: pack_lists(lengths, col) for name, col in columns.items()}
    )


def map_with_replies(
    blocks: DataFrame,
    shard_replies: DataFrame,
    map_fn: Callable[[dict, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its replies and apply ``map_fn`` to them."""
    cogrouped = blocks.groupBy("block").cogroup(shard_replies.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, replies: map_fn(first_row(block), replies), schema
    )


def gather_reply_column(replies: pa.Table, name: str, shards: np.ndarray) -> np.ndarray:
    """Return one column of a block's replies in the original key order, given each key's shard."""
    if not len(shards):
        return np.zeros(0, np.int64)
    values_by_shard = concat_message_column(replies.sort_by("shard"), name).to_numpy()
    values = np.empty_like(values_by_shard)
    values[_argsort_by_shard(shards)] = values_by_shard
    return values


def first_row(table: pa.Table | pa.RecordBatch) -> dict:
    """Return the first row as a dict of Python values, keeping lists as Arrow arrays."""
    scalars = {name: table[name][0] for name in table.column_names}
    return {
        name: scalar.values if isinstance(scalar, pa.ListScalar) else scalar.as_py()
        for name, scalar in scalars.items()
    }


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    downcast = shards.astype(np.min_scalar_type(int(shards.max(initial=0))))
    return np.argsort(downcast, kind="stable")
