"""Tests that both classifiers learn a synthetic signal, score full texts and handle bad labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    random_text,
)
from tests.support.tables import physical_plan, collect_sorted
from wardstar.llm.quality import fit_sigmoid, score_quality, train_quality
from wardstar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

# Synthetic insults used only as test data.
TOXIC_WORDS = ("Snarfblat", "grümpel", "zonkhead")


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), mark=pa.int32())


def create_dirty_labels_df(spark, labels):
    """Create labels keyed by ID, adding duplicates and invalid labels that must be ignored."""
    rows = list(enumerate(labels))
    return create_labels_df(
        spark, [*rows, *rows[:9], (None, 1), (-1, None), (-6, 0), (-6, 1), (-4, 7)]
    )


def test_detects_toxicity_in_word_variants_and_at_end_of_long_text(spark):
    rng = random.Random(1)
    labels = [int(n % 5 == 0) for n in range(300)]
    rows = [
        (
            n,
            f"{random_text(rng, 20)} {rng.choice(TOXIC_WORDS) * label}, {random_text(rng, 20)}",
        )
        for n, label in enumerate(labels)
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows + edge_case_rows()))
    model = train_toxicity(docs_df, create_dirty_labels_df(spark, labels), "mark")

    toxic = [
        (1, "you ZONKHEADS!"),
        (2, "GRÜMPEL"),
        (3, "w1 w2 " * 100_000 + "snarfblat"),
    ]
    clean = [(4, random_text(rng, 40)), (5, "w1 w2 " * 100_000), *edge_case_rows()[:11]]
    test_df = with_conflicting_columns(create_df(spark, toxic + clean))
    scores = collect_sorted(score_toxicity(test_df, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [1, 2, 3]
    assert (
        dict(scores)[-1]
        == dict(scores)[-2]
        == pytest.approx(1 / (1 + np.exp(-model.intercept)))
    )

    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.columns == test_df.columns and filtered_df.count() == len(clean)
    assert physical_plan(filtered_df).count(") ArrowEvalPython") == 1


def test_detects_rare_insult_among_thousands_of_more_predictive_ngrams(spark):
    rng = random.Random(4)
    # Random strings serve as synthetic common insults.
    common_insults = [
        "".join(rng.choices("bcfgijlmpqrstuvwxy", k=12)) for _ in range(300)
    ]
    texts = [
        f"{random_text(rng, 20, 50)} {insult}"
        for insult in common_insults * 12 + ["zonkhead"] * 8
    ]
    labels = [1] * len(texts) + [0] * len(texts)
    texts += [random_text(rng, 80, 50) for _ in texts]
    docs_df = create_df(spark, enumerate(texts))
    labels_df = create_labels_df(spark, enumerate(labels))
    model = train_toxicity(docs_df, labels_df, "mark")

    test_df = create_df(spark, [(1, "w1 w2"), (2, "w1 w2 zonkhead")])
    scores = dict(collect_sorted(score_toxicity(test_df, model), "doc_id", "score"))
    assert len(model.grams) > 10_000 and scores[2] > max(scores[1], 0.5)


def test_quality_score_uses_full_text(spark):
    rng = random.Random(2)

    def make_text(is_good: int, length: int) -> str:
        # Low-quality examples are synthetic texts that are deliberately corrupted.
        text = random_text(rng, length, 200)
        return text if is_good else text.upper().replace(" ", "!! $$$ ")

    labels = [int(n % 4 > 0) for n in range(240)]
    rows = [(n, make_text(label, 150)) for n, label in enumerate(labels)]
    docs_df = with_conflicting_columns(create_df(spark, rows + edge_case_rows()))
    model = train_quality(docs_df, create_dirty_labels_df(spark, labels), "mark")

    test_rows = [(n, make_text(n % 2, 100)) for n in range(40)]
    test_rows += [
        (40, f"{make_text(1, 500)} {make_text(0, 20_000)}"),
        (41, f"{make_text(0, 200)} {make_text(1, 50_000)}"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(create_df(spark, test_rows + edge_case_rows())), model
    )
    scores = collect_sorted(scored_df, "doc_id", "score", "margin")
    assert len(scores) == len(test_rows + edge_case_rows()) and all(
        0 <= row[1] <= 1 for row in scores
    )
    assert all((score >= 0.5) == n % 2 for n, score, _ in scores if n in range(42))
    assert [margin for n, _, margin in scores if n in (-1, -2)] == [0, 0]


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(3)
    margins = rng.normal(0, 0.1, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(30 * margins + 1)))
    assert fit_sigmoid(margins, labels) == pytest.approx((30, 1), rel=0.06)
    assert np.isfinite(fit_sigmoid(margins[:50], margins[:50] > 0)).all()


@pytest.mark.parametrize("marks", [[], [(-4, 0), (-5, 0), (-7, 0)], [(-1, 0), (-2, 1)]])
def test_scores_are_constant_without_training_text_for_both_classes(spark, marks):
    docs_df = create_df(spark, edge_case_rows())
    labels_df = create_labels_df(spark, marks)
    toxicity_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df, "mark"))
    quality_df = score_quality(docs_df, train_quality(docs_df, labels_df, "mark"))
    (toxicity_score,), (quality_score,) = (
        {round(row.score, 6) for row in df.collect()}
        for df in (toxicity_df, quality_df)
    )
    assert 0 < toxicity_score < 0.5 and 0 < quality_score < 1
