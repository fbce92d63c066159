"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# What a row is taken to cost beside its text, so that empty texts fill a chunk too.
_ROW_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Several texts as one stream of ``tokens``, which are indices into ``vocabulary``."""

    lengths: np.ndarray
    tokens: np.ndarray
    vocabulary: pa.Array


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``size`` bytes of ``text``, never cutting a text."""
    pending, room = [], size
    for batch in batches:
        costs = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        before, start = lengths_to_offsets(costs), 0
        while start < len(batch):
            end = min(int(np.searchsorted(before, before[start] + room)), len(batch))
            pending.append(batch.slice(start, end - start))
            room -= before[end] - before[start]
            start = end
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], size
    if pending:
        yield pa.concat_batches(pending)


def chunk_texts(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Cut one array of texts into :func:`chunks`."""
    return (
        chunk["text"]
        for chunk in rebatch_by_size([pa.record_batch({"text": texts})], size)
    )


def encode_tokens(lists: pa.ListArray) -> TokenizedTexts:
    """Number the strings of a list per text, leaving out empty ones."""
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    owners = pc.list_parent_indices(lists).filter(filled).to_numpy()
    encoded = words.filter(filled).dictionary_encode()
    lengths = np.bincount(owners, minlength=len(lists))
    return TokenizedTexts(lengths, encoded.indices.to_numpy(), encoded.dictionary)


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space."""
    return encode_tokens(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace every ASCII character but letters and digits by a space."""
    table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    )
    valid, offsets, data = texts.buffers()
    blanked = pa.py_buffer(data.to_pybytes().translate(table))
    return pa.Array.from_buffers(
        texts.type, len(texts), [valid, offsets, blanked], 0, texts.offset
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive stretches starts, and lastly where they all end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the first element and each one that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is many times faster than ``np.unique`` hashing."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def distinct_pairs(
    one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both sides of the sorted distinct pairs of 31-bit numbers, and which of them each pair is."""
    low = int(other.max(initial=0)).bit_length()
    spare = len(one).bit_length()
    keys = one.astype(np.int64) << low | other
    if int(keys.max(initial=0)).bit_length() + spare < 64:
        # With each place packed under its key, a plain sort does the work of a far slower argsort.
        keys <<= spare
        keys |= np.arange(len(keys))
        keys.sort()
        order = keys & (1 << spare) - 1
        keys >>= spare
    else:
        order = np.argsort(keys)
        keys = keys[order]
    is_new = mark_run_starts(keys)
    numbers = np.empty(len(keys), np.int32)
    numbers[order] = np.cumsum(is_new, dtype=np.int32) - 1
    keys = keys.compress(is_new)
    return keys >> low, keys & (1 << low) - 1, numbers


def sum_by_group(groups: np.ndarray, counts: np.ndarray, size: int = 0) -> np.ndarray:
    """Add up integers by group number."""
    return np.bincount(groups, counts, size).astype(np.int64)


def lists_of(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack(*vectors: np.ndarray) -> bytes:
    """Compress vectors of non-negative integers, with bytes of equal significance side by side."""
    header, planes = [len(vectors)], []
    for vector in vectors:
        narrow = vector.astype(np.min_scalar_type(int(vector.max(initial=0))))
        header += [len(narrow), narrow.itemsize]
        planes.append(narrow.view(np.uint8).reshape(-1, narrow.itemsize).T.copy())
    return zstandard.compress(b"".join([np.array(header, np.int64), *planes]), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """The vectors that were given to :func:`pack`, as 64-bit integers."""
    data = zstandard.decompress(packed)
    count = int(np.frombuffer(data, np.int64, 1)[0])
    vectors, at = [], 8 + 16 * count
    for length, width in (
        np.frombuffer(data, np.int64, 2 * count, 8).reshape(-1, 2).tolist()
    ):
        planes = np.frombuffer(data, np.uint8, length * width, at).reshape(
            width, length
        )
        vectors.append(
            np.stack(planes, axis=1).ravel().view(f"u{width}").astype(np.int64)
        )
        at += length * width
    return vectors


def pack_lists(lengths: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Like :func:`lists_of` for non-negative integers, with each list packed behind its length."""
    lists = np.split(values, np.cumsum(lengths))[:-1]
    return pa.array(
        [len(each).to_bytes(4, "little") + pack(each) for each in lists], pa.binary()
    )


def unpack_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    """The lengths that were given to :func:`pack_lists`."""
    return np.array(
        [int.from_bytes(each.as_buffer()[:4], "little") for each in lists], np.int64
    )


def unpack_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """The values that were given to :func:`pack_lists`, in 32 bits if they all fit."""
    offsets = lengths_to_offsets(unpack_lengths(lists))
    values = np.empty(offsets[-1], np.int32)
    for start, packed in zip(offsets, lists, strict=False):
        (each,) = unpack(packed.as_py()[4:])
        if each.max(initial=0) > np.iinfo(values.dtype).max:
            values = values.astype(np.int64)
        values[start : start + len(each)] = each
    return values


def pack_strings(strings: pa.Array) -> bytes:
    """Compress strings, ending each with a byte that UTF-8 never uses."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return zstandard.compress(b"\xff".join([*values, b""]), 3)


def unpack_strings(packed: bytes) -> pa.Array:
    data = zstandard.decompress(packed)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0xFF)
    offsets = np.append(0, ends - np.arange(len(ends))).astype(np.int32)
    buffers = (pa.py_buffer(offsets), pa.py_buffer(data.translate(None, b"\xff")))
    return pa.StringArray.from_buffers(len(ends), *buffers)
