"""Tests that packing round-trips and that the array helpers match pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import spaced_words
from wardstar.llm import arrays

NUMBER = st.integers(0, 5) | st.integers(0, 2**31 - 1)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))), st.lists(st.text()))
def test_packing_round_trips(vectors, strings):
    packed = arrays.pack(*(np.array(vector, np.int64) for vector in vectors))
    assert [vector.tolist() for vector in arrays.unpack(packed)] == vectors
    packed = arrays.pack_strings(pa.array(strings, pa.string()))
    assert arrays.unpack_strings(packed).to_pylist() == strings


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBER, NUMBER)))
def test_distinct_pairs(pairs):
    left, right, inverse_indices = arrays.distinct_pairs(
        *np.array(pairs, np.int32).reshape(-1, 2).T
    )
    actual = list(zip(left, right, strict=True))
    assert (
        actual == sorted(set(pairs))
        and [actual[idx] for idx in inverse_indices] == pairs
    )


@settings(deadline=None)
@given(st.lists(st.text(" \t\x0b\x1c\x85aAéÉ😀")), st.integers(1, 300))
def test_rebatching_preserves_all_tokens(texts, batch_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    actual = []
    for chunk in arrays.rebatch_by_size([batch[:2], batch[2:]], batch_size):
        lengths, tokens, vocabulary = arrays.tokenize_whitespace(chunk["text"])
        actual += arrays.lists_of(lengths, vocabulary.take(tokens)).to_pylist()
    assert actual == list(map(spaced_words, texts))
