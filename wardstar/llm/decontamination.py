"""Detect benchmark contamination in training text using one FM-index per shard.

Each task splits its documents into shards and indexes the words of one shard at a time. It runs a
backward search for every benchmark window (word n-gram), locates the matches, and merges
overlapping or adjacent ones into spans to remove. Words must match exactly. No text is shuffled.

Executors build the benchmark windows and write them to shared storage, one file per block.
Each shard is indexed once and then searched against these files sequentially.
"""

import math
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    col,
    concat,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from wardstar.llm import arrays, corpus
from wardstar.llm.corpus import WORD_PATTERN
from wardstar.llm.fm_index import FMIndex
from wardstar.storage.scratch import create_scratch_dir

_SPAN_FIELDS = ("first_word", "end_word", "first_char", "end_char")
_SPANS_TYPE = f"array<struct<{', '.join(f'{field}: long' for field in _SPAN_FIELDS)}>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
)
_BLOCK_SCHEMA = (
    "vocabulary array<string>, tokens array<int>, ends array<int>, widths array<int>,"
    " user_offsets array<int>, users array<int>, item_ids array<string>"
)
# Terminates each document in a shard's index. Word symbols start at the next value.
_BOUNDARY_TOKEN = 1


class _BenchmarkWindows(NamedTuple):
    """The distinct windows of one benchmark block, stored as slices of ``tokens``.

    ``users[user_offsets[n] : user_offsets[n + 1]]`` indexes the items that produced window ``n``.
    """

    vocabulary: pa.Array
    tokens: np.ndarray
    ends: np.ndarray
    widths: np.ndarray
    user_offsets: np.ndarray
    users: np.ndarray
    item_ids: pa.Array


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 2**21,
    benchmark_bytes: int = 2**21,
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. A window is any ``window`` consecutive
    words of an item, or the entire item if it is shorter. ``n_hit`` counts the words covered by a
    matching window. ``item_ids`` holds the sorted string IDs of the matched items. ``spans`` holds
    the maximal runs of matched words, as zero-based, end-exclusive word and character offsets.

    The benchmark is split into blocks of about ``benchmark_bytes``, and each task loads one block
    at a time. Blocks are written under ``spark.checkpoint.dir``, which PyArrow must be able to open
    on the executors. Null and empty texts have no words. Rows with the same ``item_id`` count as
    one item. Items with a null ID still match but are omitted from ``item_ids``.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    files = _write_windows(benchmark, window, benchmark_bytes)
    result_df = corpus.with_struct_fields(
        documents, _contamination_column(files, shard_bytes)
    )
    return result_df.withColumn(
        "item_ids", sort_array(array_distinct(array_compact("item_ids")))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` matches, preserving the input columns."""
    wrapped_df = documents.select(struct("*").alias("row"), "doc_id", "text")
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .filter("n_hit = 0")
        .select("row.*")
    )


def remove_spans(contamination_df: DataFrame) -> DataFrame:
    """Remove the contaminated ``spans`` from ``text``, keeping the rest of each document."""
    starts = concat(F.array(lit(0)), col("spans.end_char"))
    ends = concat(col("spans.first_char"), F.array(length("text")))
    segments = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    cleaned = when(size("spans") > 0, array_join(segments, "")).otherwise(col("text"))
    return contamination_df.withColumn("text", cleaned)


def _write_windows(benchmark: DataFrame, window: int, block_bytes: int) -> list[str]:
    """Hash distinct items into blocks of about ``block_bytes``, write their windows, return paths."""

    def build_block(items: pa.Table) -> pa.Table:
        fields = _build_windows(items, window)._asdict()
        return pa.table(
            {
                name: arrays.lists_of([len(values)], values)
                for name, values in fields.items()
            }
        )

    item_id = col("item_id").cast("string")
    items_df = benchmark.select(
        item_id, make_valid_utf8(corpus.text()).alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", *items_df.columns)))).first()[0]
        or 1
    )
    block_id = pmod(
        xxhash64(*items_df.columns), lit(math.ceil(total_bytes / block_bytes))
    )
    blocks_df = (
        items_df.withColumn("block", block_id)
        .groupBy("block")
        .applyInArrow(build_block, _BLOCK_SCHEMA)
    )
    output_dir = f"{create_scratch_dir(benchmark.sparkSession, 'windows')}/blocks"
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(
        output_dir, compression="snappy"
    )
    return (
        benchmark.sparkSession.read.schema(_BLOCK_SCHEMA)
        .parquet(output_dir)
        .inputFiles()
    )


def _read_windows(files: Sequence[str]) -> Iterable[_BenchmarkWindows]:
    for file in files:
        # Hadoop uses the s3a and s3n URI schemes, but PyArrow expects s3.
        filesystem, path = FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", file))
        with filesystem.open_input_file(path) as input_file:
            table = pq.ParquetFile(input_file).read(use_threads=False)
        if len(table):
            vocabulary, *int_arrays, item_ids = (
                table[name][0].values for name in _BenchmarkWindows._fields
            )
            yield _BenchmarkWindows(
                vocabulary, *(array.to_numpy() for array in int_arrays), item_ids
            )


def _tokenize_words(texts: pa.Array) -> arrays.TokenizedTexts:
    return arrays.tokenize_whitespace(arrays.replace_punctuation(texts))


def _build_windows(items: pa.Table, window: int) -> _BenchmarkWindows:
    words = _tokenize_words(items["text"].combine_chunks())
    widths = np.minimum(words.lengths, window)
    window_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    item_indices = arrays.lengths_to_segment_ids(window_counts)
    ends = arrays.concat_ranges(
        arrays.lengths_to_offsets(words.lengths)[:-1] + widths, window_counts
    )
    ngrams = _to_padded_matrix(words.tokens, ends, widths[item_indices])
    keys = ngrams.view(f"S{ngrams.itemsize * ngrams.shape[1]}").ravel()
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(arrays.mark_run_starts(keys[order]))
    distinct_indices = order[group_starts]
    return _BenchmarkWindows(
        vocabulary=words.vocabulary,
        tokens=words.tokens,
        ends=ends[distinct_indices].astype(np.int32),
        widths=widths[item_indices[distinct_indices]].astype(np.int32),
        user_offsets=np.append(group_starts, len(order)).astype(np.int32),
        users=item_indices[order].astype(np.int32),
        item_ids=items["item_id"].combine_chunks(),
    )


def _to_padded_matrix(
    tokens: np.ndarray, ends: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one token slice per row, left-padded with -1."""
    offsets = np.arange(-widths.max(initial=1), 0)
    return np.where(
        offsets >= -widths[:, None],
        tokens.take(ends[:, None] + offsets, mode="clip"),
        -1,
    )


def _contamination_column(files: Sequence[str], shard_bytes: int) -> Column:
    @arrow_udf(_CONTAMINATION_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        shards = arrays.rebatch_by_size([pa.record_batch({"text": texts})], shard_bytes)
        return pa.concat_arrays(
            [_search_shard(shard, _read_windows(files)) for shard in shards]
        )

    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return search.asNondeterministic()(make_valid_utf8(corpus.text()))


def _search_shard(
    shard: pa.RecordBatch, blocks: Iterable[_BenchmarkWindows]
) -> pa.StructArray:
    words = _tokenize_words(shard["text"])
    index = FMIndex(
        np.insert(
            words.tokens + _BOUNDARY_TOKEN + 1,
            np.cumsum(words.lengths),
            _BOUNDARY_TOKEN,
        )
    )
    doc_offsets = arrays.lengths_to_offsets(words.lengths + 1)

    empty = np.zeros(0, np.int64)
    starts, ends = [empty], [empty]
    matched_items = [
        pa.record_batch({"owner": empty, "item_id": pa.array([], pa.string())})
    ]
    for windows in blocks:
        window_ids, positions = _find_occurrences(index, words.vocabulary, windows)
        starts.append(positions)
        ends.append(positions + windows.widths[window_ids])
        matched_items.append(
            _get_matched_items(
                np.searchsorted(doc_offsets, positions, "right") - 1,
                window_ids,
                windows,
            )
        )

    starts, ends = _merge_spans(np.concatenate(starts), np.concatenate(ends))
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    matched_items = pa.concat_batches(matched_items).sort_by("owner")
    n_items = np.bincount(matched_items["owner"].to_numpy(), minlength=len(shard))
    columns = {
        "n_words": words.lengths,
        "n_hit": arrays.sum_by_group(doc_indices, ends - starts, len(shard)),
        "item_ids": arrays.lists_of(n_items, matched_items["item_id"]),
        "spans": _build_spans(
            shard["text"],
            doc_indices,
            starts - doc_offsets[doc_indices],
            ends - doc_offsets[doc_indices],
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_occurrences(
    index: FMIndex, vocabulary: pa.Array, windows: _BenchmarkWindows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window index and the position in the shard of every match."""
    shard_token_ids = pc.index_in(windows.vocabulary.cast(vocabulary.type), vocabulary)
    # Words missing from the shard map to 0. Windows containing one cannot match, so skip them.
    symbols = (
        pc.add(shard_token_ids, _BOUNDARY_TOKEN + 1)
        .fill_null(0)
        .to_numpy()[windows.tokens]
    )
    missing_cumsum = arrays.lengths_to_offsets(symbols == 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.ends] == missing_cumsum[windows.ends - windows.widths]
    )
    first_rows, counts = index.search(
        _to_padded_matrix(symbols, windows.ends[candidates], windows.widths[candidates])
    )
    return np.repeat(candidates, counts), index.locate(
        arrays.concat_ranges(first_rows, counts)
    )


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _get_matched_items(
    doc_indices: np.ndarray, window_ids: np.ndarray, windows: _BenchmarkWindows
) -> pa.RecordBatch:
    """Pair each document index (``owner``) with the ``item_id`` of every item it matches."""
    pairs = arrays.distinct(doc_indices << 32 | window_ids)
    window_ids = pairs & 0xFFFFFFFF
    item_offsets = windows.user_offsets[window_ids]
    item_counts = windows.user_offsets[window_ids + 1] - item_offsets
    item_indices = windows.users[arrays.concat_ranges(item_offsets, item_counts)]
    pairs = arrays.distinct(np.repeat(pairs - window_ids, item_counts) | item_indices)
    item_ids = windows.item_ids.take(pairs & 0xFFFFFFFF)
    return pa.record_batch({"owner": pairs >> 32, "item_id": item_ids})


def _build_spans(
    texts: pa.Array, doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    """Return each document's spans with both word and character offsets."""
    counts = np.bincount(doc_indices, minlength=len(texts))
    offsets = arrays.lengths_to_offsets(counts)
    first_chars = np.empty_like(starts)
    end_chars = np.empty_like(ends)
    for doc_index in np.flatnonzero(counts):
        words = re.finditer(WORD_PATTERN, texts[doc_index].as_py())
        bounds = np.fromiter((word.span() for word in words), (np.int64, 2))
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        first_chars[doc_slice], end_chars[doc_slice] = (
            bounds[starts[doc_slice], 0],
            bounds[ends[doc_slice] - 1, 1],
        )
    spans = pa.StructArray.from_arrays(
        [starts, ends, first_chars, end_chars], _SPAN_FIELDS
    )
    return arrays.lists_of(counts, spans)
