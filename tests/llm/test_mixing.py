"""Tests that data mixing meets source targets, is unbiased, and ignores row order and partitioning."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    random_text,
    spaced_words,
)
from tests.support.tables import collect_sorted
from wardstar.llm.mixing import (
    apply_mix,
    pivotal_round,
    plan_mix,
    compute_source_targets,
)

COLUMNS = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}


def create_weights_df(spark, *rows):
    return create_df(spark, rows, source=pa.string(), weight=pa.float64())


def test_pivotal_round_preserves_total_and_expected_values():
    sizes = np.array([1, 3, 10, 10, 25, 400, 7])
    shares = sizes * np.array([0.1, 0.5, 0.9, 0.0, 0.3, 0.02, 1.0])
    rng = np.random.default_rng(1)
    draws = np.array([pivotal_round(shares, sizes, rng) for _ in range(4000)])
    assert np.allclose(draws.sum(axis=1), shares.sum())
    assert (((draws > 1e-6) & (draws < sizes - 1e-6)).sum(axis=1) <= 1).all()
    assert np.allclose(draws.mean(axis=0) / sizes, shares / sizes, atol=0.03)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = [("a", 10), ("b", 100), ("c", 890), ("empty", 0), ("unweighted", 0)]
    sizes = create_df(spark, sizes, source=pa.string(), source_size=pa.int64())
    weights_df = create_weights_df(
        spark, ("a", 8), ("b", 1), ("c", 1), ("empty", 1), ("absent", 9)
    )
    targets = dict(
        collect_sorted(
            compute_source_targets(sizes, weights_df, 1.5, 2), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"a": 20, "b": 200, "c": 1280, "empty": 0, "unweighted": 0}
    )


def test_deep_tree_meets_targets_within_half_a_document(spark):
    rng = random.Random(2)
    sources = ["hot"] * 300 + ["small"] * 20 + [None] * 20 + ["unweighted"] * 5
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [(*row, "odd") for row in edge_case_rows()]
    documents_df = with_conflicting_columns(create_df(spark, rows, **COLUMNS))
    weights_df = create_weights_df(
        spark, ("hot", 7), ("small", 5), (None, 0.1), ("odd", 150), ("x", None)
    )
    options = {"scale": 1.5, "leaf_size": 20, "fan_in": 4}
    plan_df = plan_mix(documents_df, weights_df, **options)
    plan_rows = plan_df.collect()

    sampled_tokens = Counter()
    for row in apply_mix(documents_df, plan_df).collect():
        sampled_tokens[row.source] += len(spaced_words(row.text))
        assert row.copy in (1, 2) and row.copies == "extra" and spaced_words(row.text)
    assert sum(row.n_rows for row in plan_rows) == len(rows)
    for source in {*sources, "odd"}:
        source_plan = [row for row in plan_rows if row.source == source]
        assert source_plan[0].source_size == sum(
            len(spaced_words(r[1])) for r in rows if r[2] == source
        )
        assert (
            abs(sampled_tokens[source] - source_plan[0].target)
            <= max(r.size * r.n_rows for r in source_plan) / 2
        )
    assert sampled_tokens["unweighted"] == 0
    assert {row.copies for row in plan_rows if row.source == "small"} == {2}
    assert {row.copies for row in plan_rows if row.source == "hot"} == {1, 2}
    assert {row.copies for row in plan_rows if row.source is None} == {0, 1}

    reordered_df = create_df(spark, rows[::-1], **COLUMNS).repartition(5)
    assert set(plan_mix(reordered_df, weights_df, **options).collect()) == set(
        plan_rows
    )
