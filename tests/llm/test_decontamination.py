"""Tests FM-index decontamination against a sliding-window reference implementation."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    benchmark_hits,
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    tokenize_words,
    random_text,
)
from tests.support.tables import physical_plan, collect_sorted
from wardstar.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_spans,
)
from wardstar.llm.fm_index import FMIndex, build_suffix_array


def create_benchmark_df(spark, items):
    return create_df(spark, items, item_id=pa.int64(), text=pa.string())


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70]), min_size=1, max_size=200),
    st.integers(1, 5),
)
def test_fm_index_locates_all_occurrences(tokens, width):
    terminated = [*tokens, 0]
    expected_suffix_array = sorted(
        range(len(terminated)), key=lambda start: terminated[start:]
    )
    assert build_suffix_array(np.array(terminated)).tolist() == expected_suffix_array

    index = FMIndex(np.array(tokens), sample_every=4)
    phrases = [tokens[:width], tokens[-width:], tokens[::-1][:width], tokens[:1]]
    padded = np.array([[-1] * (width - len(phrase)) + phrase for phrase in phrases])
    for phrase, first, count in zip(phrases, *index.search(padded), strict=True):
        positions = [
            pos
            for pos in range(len(tokens))
            if tokens[pos : pos + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == positions


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"shard_bytes": 900, "benchmark_bytes": 200},
        {"shard_bytes": 900, "benchmark_bytes": 30},
    ],
    ids=["one block", "a few blocks", "many blocks"],
)
def test_hits_match_sliding_window_reference(spark, options):
    rng = random.Random(1)
    items = [(n, random_text(rng, rng.randint(3, 9), 5)) for n in range(2, 14)]
    items += [
        (20, "SECOND, ending"),
        (21, None),
        (22, "?!"),
        (None, "one batch"),
        items[0],
    ]
    items += [(2, "another text"), (23, "another text"), (24, "École École école")]
    rows = [
        (n, random_text(rng, rng.randint(0, 60), 5)) for n in range(80)
    ] + edge_case_rows()

    docs_df = with_conflicting_columns(create_df(spark, rows))
    benchmark_df = create_benchmark_df(spark, items)
    actual = find_contamination(docs_df, benchmark_df, window=4, **options).collect()
    assert len(actual) == len(rows) and sum(row.n_hit > 0 for row in actual) > 30
    for row in actual:
        hit_positions, item_ids = benchmark_hits(row.text, items, 4)
        words = tokenize_words(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [span.first_word for span in row.spans] == sorted(
            hit_positions - {pos + 1 for pos in hit_positions}
        )
        for first_word, end_word, first_char, end_char in row.spans:
            assert (
                tokenize_words(row.text[first_char:end_char])
                == words[first_word:end_word]
            )


def test_removes_spans_without_crossing_document_boundaries(spark):
    rows = [
        (1, "Né ici: One, TWO three! Fin 😀 one two three"),
        (2, "one two"),
        (3, "three"),
    ]
    docs_df = with_conflicting_columns(create_df(spark, [*rows, (4, None)]).coalesce(1))
    benchmark_df = create_benchmark_df(spark, [(1, "one two three")])
    cleaned_df = remove_spans(find_contamination(docs_df, benchmark_df))
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, "Né ici: ! Fin 😀 "),
        *rows[1:],
        (4, None),
    ]

    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.columns == docs_df.columns and collect_sorted(
        filtered_df, "doc_id"
    ) == [(2,), (3,), (4,)]
    plan = physical_plan(filtered_df)
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_multi_block_benchmark_runs_in_one_pass_without_collect(spark, monkeypatch):
    items = [(n, f"question {n} and its answer") for n in range(40)]
    docs_df = create_df(spark, items)
    benchmark_df = create_benchmark_df(spark, items)
    monkeypatch.setattr(
        type(benchmark_df), "toArrow", lambda _: pytest.fail("rows were collected")
    )
    result_df = find_contamination(docs_df, benchmark_df, benchmark_bytes=30)
    assert collect_sorted(result_df, "doc_id", "n_hit") == [(n, 5) for n in range(40)]
    assert "Join" not in physical_plan(result_df)


@pytest.mark.parametrize("items", [[], [(1, None), (2, "")]])
def test_benchmark_without_tokens_drops_no_documents(spark, items):
    docs_df = create_df(spark, edge_case_rows()[:5])
    assert drop_contaminated(docs_df, create_benchmark_df(spark, items)).count() == 5
