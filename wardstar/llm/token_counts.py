"""Counts each document's tokens while tokenizing every distinct pre-token only once.

A tokenizer never merges across certain whitespace boundaries, so a text's token count is the sum
over the *pre-tokens* between those boundaries. Documents are reduced to pre-token frequencies. The
distinct pre-tokens of the corpus are hash-partitioned into shards and tokenized there, and their
token counts are joined back and summed. No document is ever encoded as token ids.
"""

from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from wardstar.llm import arrays, blocks, corpus
from wardstar.llm.blocks import answer, gather_reply_column, concat_message_column
from wardstar.storage.scratch import store

_PRE_TOKENS_PER_SHARD = 750_000
_PRE_TOKEN_BATCH_SIZE = 10_000

# Pre-token boundaries for each kind of tokenizer.
_SPLIT_PATTERNS = (
    # Tokenizers that discard whitespace.
    None,
    # Tokenizers that attach whitespace to the next word, such as byte-level BPE.
    r"(?<=[^\s\x1c-\x1f])(?=[\x20\x09-\x0D])",
    # Tokenizers that treat the start of a text as a space, such as SentencePiece.
    r"(?<=[^ ▁]) (?=[\s\S])",
)
_PROBE_TEXT = "  It's a  test,\n\n of\twhite   space: 12 345 … naïve ?! \r\nend. \n x "


@corpus.frees_shuffles
def count_tokens(
    documents: DataFrame,
    tokenizer_file: str | Path,
    *,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``.

    ``tokenizer_file`` is a ``.json`` file of the tokenizers library or a SentencePiece ``.model``,
    and only needs to be readable on the driver. Counts match the library's own, with no special
    tokens added and no truncation or padding. Raises ValueError if the tokenizer merges across
    whitespace.

    Null and empty texts have zero bytes and zero tokens. Duplicate rows are counted separately.
    """
    path = Path(tokenizer_file)
    content = path.read_bytes()
    split_pattern = _detect_split_pattern(_load_token_counter(path.suffix, content))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (path.suffix, content)
    )

    passthrough = struct(
        col("doc_id").cast("long").alias("doc_id"),
        octet_length(corpus.text()).cast("long").alias("n_bytes"),
    )
    block_schema = "frequencies binary, pre_tokens binary, n_distinct long"
    encode_block = partial(_build_count_matrix, split_pattern)
    encoded_blocks = store(
        blocks.encode_blocks(
            documents, passthrough, encode_block, block_schema, block_bytes
        )
    )
    n_shards = (
        encoded_blocks.agg(F.sum("n_distinct")).first()[0] or 0
    ) // _PRE_TOKENS_PER_SHARD + 1

    def build_requests(block: dict) -> tuple[np.ndarray, dict]:
        pre_tokens = arrays.unpack_strings(block["pre_tokens"])
        return arrays.hash_strings(pre_tokens) % n_shards, {"pre_token": pre_tokens}

    def count_shard_tokens(messages: pa.Table) -> pa.Table:
        count = _load_token_counter(*tokenizer_broadcast.value)
        requested = concat_message_column(messages, "pre_token").dictionary_encode()
        vocabulary = requested.dictionary.to_numpy(zero_copy_only=False)
        token_counts = []
        for start in range(0, len(vocabulary), _PRE_TOKEN_BATCH_SIZE):
            token_counts += count(
                vocabulary[start : start + _PRE_TOKEN_BATCH_SIZE].tolist()
            )
        return answer(
            messages,
            pieces=np.array(token_counts, np.int32)[requested.indices.to_numpy()],
        )

    def sum_document_tokens(block: dict, replies: pa.Table) -> pa.Table:
        token_counts = gather_reply_column(replies, "pieces", build_requests(block)[0])
        index_deltas, frequencies = arrays.unpack(block["frequencies"])
        row_indices, pre_token_ids = np.divmod(
            np.cumsum(index_deltas), max(len(token_counts), 1)
        )
        rows = pa.Table.from_struct_array(block["carried"])
        totals = arrays.sum_by_group(
            row_indices, frequencies * token_counts[pre_token_ids], len(rows)
        )
        return rows.append_column("n_tokens", pa.array(totals))

    requests = blocks.ask(
        encoded_blocks.select("block", "pre_tokens"),
        build_requests,
        "pre_token array<string>",
    )
    reply_schema = f"{blocks.ADDRESS_SCHEMA}, pieces array<int>"
    shard_replies = store(
        requests.groupBy("shard").applyInArrow(count_shard_tokens, reply_schema)
    )
    return blocks.map_with_replies(
        encoded_blocks,
        shard_replies,
        sum_document_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )


def _load_token_counter(
    suffix: str, content: bytes
) -> Callable[[list[str]], list[int]]:
    if suffix == ".model":
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: list(map(len, model.encode(texts, num_threads=1)))
    if suffix != ".json":
        raise ValueError(f"a tokenizer file ends in .json or .model, not {suffix!r}")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Encode one text at a time, because the batch API starts a thread for every CPU core.
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def _detect_split_pattern(count: Callable[[list[str]], list[int]]) -> str | None:
    """Return the first split pattern that preserves the token count of every probe text prefix."""
    probes = [_PROBE_TEXT[:end] for end in range(1, len(_PROBE_TEXT) + 1)]
    for split_pattern in _SPLIT_PATTERNS:
        lengths, pre_token_ids, vocabulary = _pre_tokenize(
            split_pattern, pa.array(probes)
        )
        token_counts = np.array(count(vocabulary.to_pylist()))[pre_token_ids]
        if arrays.sum_by_group(
            arrays.lengths_to_segment_ids(lengths), token_counts, len(probes)
        ).tolist() == count(probes):
            return split_pattern
    raise ValueError(
        "this tokenizer merges across white space, so it has no pre-tokens to count"
    )


def _pre_tokenize(split_pattern: str | None, texts: pa.Array) -> arrays.TokenizedTexts:
    if split_pattern is None:
        return arrays.encode_tokens(pc.ascii_split_whitespace(texts))
    pre_tokens = (regex.split(split_pattern, text.as_py()) for text in texts)
    return arrays.encode_tokens(
        pa.array(pre_tokens, pa.list_(pa.string()), size=len(texts))
    )


def _build_count_matrix(split_pattern: str | None, rows: pa.RecordBatch) -> dict:
    """Build a block's sparse text-by-pre-token count matrix, with delta-encoded flat indices."""
    lengths, pre_token_ids, vocabulary = _pre_tokenize(split_pattern, rows["text"])
    flat_indices = (
        arrays.lengths_to_segment_ids(lengths) * len(vocabulary) + pre_token_ids
    )
    flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
    return {
        "frequencies": arrays.pack(np.diff(flat_indices, prepend=0), frequencies),
        "pre_tokens": arrays.pack_strings(vocabulary),
        "n_distinct": len(vocabulary),
    }
