"""Tests the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    random_text,
    brute_force_clusters,
)
from tests.support.tables import assert_same_rows, collect_sorted
from wardstar.llm import jaccard_join, overlap_search
from wardstar.llm.jaccard_join import drop_near_duplicates, find_near_duplicates

SETS = st.sets(st.integers(-8, 8), min_size=1)


@settings(deadline=None)
@given(
    st.lists(SETS, min_size=1, max_size=25), SETS, st.integers(1, 8), st.integers(0, 5)
)
def test_divide_skip_matches_set_intersection(sets, query, min_overlap, start):
    index = overlap_search.InvertedIndex([np.array(sorted(tokens)) for tokens in sets])
    stop = len(sets) - start // 2
    matched_ids, overlaps = index.search(
        np.array(sorted(query)), min_overlap, start, stop
    )
    overlap_by_id = {set_id: len(sets[set_id] & query) for set_id in range(start, stop)}
    expected = [
        (set_id, count)
        for set_id, count in overlap_by_id.items()
        if count >= min_overlap
    ]
    assert list(zip(matched_ids, overlaps, strict=True)) == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 30)), st.integers(1, 3))),
    st.integers(1, 9),
)
def test_merge_skip_finds_all_runs_meeting_threshold(weighted_bounds, min_weight):
    posting_lists = [sorted(bounds)[len(bounds) % 2 :] for bounds, _ in weighted_bounds]
    weights = [weight for _, weight in weighted_bounds]
    totals = np.zeros(31, int)
    for bounds, weight in zip(posting_lists, weights, strict=True):
        for start, end in zip(bounds[::2], bounds[1::2], strict=True):
            totals[start:end] += weight
    runs = overlap_search.merge_skip(posting_lists, weights, min_weight, 2, 28)
    actual = [(pos, weight) for start, end, weight in runs for pos in range(start, end)]
    assert actual == [
        (pos, totals[pos]) for pos in range(2, 28) if totals[pos] >= min_weight
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Generate texts with similarities near the threshold.

    Includes a large cluster, chains of successive edits, shared passages and short texts.
    """
    rng, texts = random.Random(1), []

    def apply_random_edit(text: str) -> str:
        words = text.split()
        pos = rng.randrange(len(text.split()))
        words[pos : pos + rng.randint(0, 2)] = random_text(
            rng, rng.randint(0, 2), 10**6
        ).split()
        return " ".join(words)

    base_text = random_text(rng, 70)
    passage = random_text(rng, 30)
    texts += [apply_random_edit(base_text) for _ in range(90)] + [
        base_text.upper()
    ] * 10
    for _ in range(8):
        texts.append(random_text(rng, rng.randint(25, 60)))
        for _ in range(10):
            texts.append(apply_random_edit(texts[-1]))
    texts += [f"{passage} {random_text(rng, n // 2, 10**6)}" for n in range(24)]
    texts += [random_text(rng, rng.randint(1, 7), 2) for _ in range(40)]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.9, 2)])
def test_sharded_join_matches_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(jaccard_join, "_SHINGLES_PER_COUNTER", 20_000)
    rows = make_near_duplicate_rows() + edge_case_rows()
    actual = find_near_duplicates(
        with_conflicting_columns(create_df(spark, rows)),
        threshold=threshold,
        shingle_words=width,
        shard_load=20_000,
        block_bytes=10_000,
    ).collect()
    expected = brute_force_clusters(rows, threshold, width)
    assert_same_rows(
        [(r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in actual], expected
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_anchoring_large_clusters_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_ANCHORED_PARTS", 3)
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        create_df(spark, rows), count_links=False, shard_load=4000
    )
    expected = [row[:3] for row in brute_force_clusters(rows, 0.75, 5)]
    assert collect_sorted(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_threshold_is_inclusive_and_one_row_per_cluster_is_kept(spark):
    rows = [
        (3, "a b c d e f g h"),
        (2, "a b c d e f g"),
        (2, "a b c d e f g"),
        (1, "a b c d e f"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (4, None), (5, ""), (None, "A b c d e f g")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id") == [(1,), (2,), (4,), (5,)]
