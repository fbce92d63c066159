"""Tests the Chinese restaurant process sampler, model normalization and word-order learning."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    spaced_words,
)
from tests.support.tables import assert_same_rows, collect_sorted
from wardstar.llm import arrays, blocks, restaurants
from wardstar.llm.language_model import score_documents

FAST_SAMPLER_OPTIONS = {"burn_in": 1, "samples": 2}


def table_count_probabilities(
    n_customers: int, discount: float, strength: float, parent_prob: float
) -> np.ndarray:
    """Return the probabilities of 1, 2, ... tables in a Chinese restaurant process (CRP).

    Computed exactly by adding the customers of a single dish (word type) one at a time.
    """
    probs = np.ones(1)
    for n_seated in range(1, n_customers):
        table_counts = np.arange(1, n_seated + 1)
        existing_weight = n_seated - discount * table_counts
        new_weight = (strength + discount * table_counts) * parent_prob
        probs = np.append(probs * existing_weight, 0) + np.append(0, probs * new_weight)
        probs /= probs.sum()
    return probs


@pytest.mark.parametrize(
    ("customers", "strength", "parent"),
    [(2, 1, 0.5), (9, 3, 0.4), (900, 1, 0.2), (900, 400, 0.3)],
)
def test_gibbs_sampler_converges_to_crp_table_count_distribution(
    customers, strength, parent
):
    rng, discount = np.random.default_rng(1), 0.7
    table_counts = np.ones(3000, np.int64)
    for _ in range(15):
        rates = (
            restaurants.sample_auxiliary_variable(table_counts, discount, strength, rng)
            * parent
        )
        table_counts = restaurants.sample_table_counts(
            np.full(len(table_counts), customers), rates, discount, rng
        )
    empirical_probs = np.bincount(table_counts - 1, minlength=customers) / len(
        table_counts
    )
    exact_probs = table_count_probabilities(customers, discount, strength, parent)
    assert np.abs(empirical_probs.cumsum() - exact_probs.cumsum()).max() < 0.04


def test_recovers_strength_parameter_from_simulated_crp():
    rng = np.random.default_rng(2)
    table_counts = np.zeros(2000, np.int64)
    for n_seated in range(50):
        table_counts += rng.random(len(table_counts)) < (8 + 0.5 * table_counts) / (
            8 + n_seated
        )
    log_likelihood = restaurants.strength_log_likelihood(
        np.full(len(table_counts), 50), table_counts, 0.5
    )
    assert restaurants.sample_strength(log_likelihood, rng) == pytest.approx(
        8, rel=0.15
    )


def test_model_is_normalized_learns_word_order_and_is_partition_invariant(spark):
    rng, vocabulary = random.Random(3), list("abcdef")

    def generate_random_walk(length: int) -> str:
        steps = rng.choices([1, 2], [9, 1], k=length)
        return " ".join(vocabulary[pos % len(vocabulary)] for pos in np.cumsum(steps))

    tokens = [*vocabulary, "unknown"]
    eval_texts = [
        "",
        *tokens,
        *(f"{a} {b}" for a in tokens for b in tokens),
        generate_random_walk(60),
    ]
    eval_texts.append(eval_texts[-1][::-1])
    rows = list(enumerate(eval_texts)) + [
        (-n, generate_random_walk(rng.randint(0, 30))) for n in range(1, 500)
    ]

    def score_eval_texts(rows: list[tuple], block_bytes: int) -> dict:
        options = FAST_SAMPLER_OPTIONS | {
            "cell_tokens": 1000,
            "block_bytes": block_bytes,
        }
        scored_df = score_documents(
            create_df(spark, rows), col("doc_id") < 0, **options
        )
        return {
            eval_texts[row.doc_id]: row
            for row in scored_df.collect()
            if row.doc_id >= 0
        }

    results = score_eval_texts(rows, 5000)
    assert (
        results[eval_texts[-2]].score
        > results[eval_texts[-2]].base_score
        > results[eval_texts[-1]].score
    )
    assert results[eval_texts[-2]].perplexity < 2

    # The probabilities of one- and two-word texts determine those of all longer texts.
    # The total probability over all texts must be 1.
    one_word_probs = np.array([10 ** results[a].score for a in tokens])
    two_word_probs = np.array(
        [[10 ** results[f"{a} {b}"].score for b in tokens] for a in tokens]
    )
    nonempty_prob = one_word_probs @ np.linalg.solve(
        np.diag(one_word_probs) - two_word_probs, one_word_probs
    )
    assert 10 ** results[""].score + nonempty_prob == pytest.approx(1, abs=1e-4)
    assert score_eval_texts(rows[::-1], 2**20) == results


def test_trigram_model_uses_two_word_context(spark):
    eval_texts = ["a x b", "c x d", "a x d", "c x b", "a x", "a new b", None]
    rows = list(enumerate(eval_texts)) + [
        (-n, eval_texts[n % 2]) for n in range(1, 401)
    ]
    rows += [(-401, "e x f"), (-402, "g x f")]
    options = FAST_SAMPLER_OPTIONS | {
        "order": 3,
        "cell_tokens": 300,
        "block_bytes": 5000,
    }
    scored_df = score_documents(create_df(spark, rows), col("doc_id") < 0, **options)
    scores = dict(collect_sorted(scored_df, "doc_id", "score"))
    probs = [10 ** scores[n] for n in range(len(eval_texts))]
    assert probs[:2] == pytest.approx([0.5, 0.5], abs=0.02)
    assert 0 < min(probs) and max(probs[2:]) < 0.005 and sum(probs) <= 1
    # A document's score must not depend on the preceding document.
    assert all(scores[-n] == scores[n % 2] for n in range(1, 401))


def test_packed_lists_preserve_empty_lists_and_large_values():
    values = np.array([0, 7, 300, 2**32 - 1, 2**40, 5])
    packed = arrays.pack_lists(np.array([3, 0, 2, 1]), values)
    assert arrays.unpack_lengths(packed).tolist() == [3, 0, 2, 1]
    assert arrays.unpack_lists(packed).tolist() == values.tolist()


def test_trigram_model_packs_numeric_payloads_as_binary(spark, monkeypatch):
    original_ask, payload_dtypes = blocks.ask, set()

    def spy_on_ask(*args):
        messages_df = original_ask(*args)
        payload_dtypes.update(
            dtype for _, dtype in messages_df.drop("block", "shard").dtypes
        )
        return messages_df

    monkeypatch.setattr(blocks, "ask", spy_on_ask)
    docs_df = create_df(spark, [(1, "a b a")])
    scored_df = score_documents(docs_df, lit(True), order=3, burn_in=0, samples=1)
    assert scored_df.first().score < 0
    assert payload_dtypes == {"array<string>", "binary"}


def test_token_counts_and_base_scores_for_edge_case_rows(spark):
    rows = edge_case_rows()
    token_lists = [[*spaced_words(text), None] for _, text in rows]
    train_mask = [doc_id is not None and doc_id < -4 for doc_id, _ in rows]
    counts = Counter(
        t
        for tokens, is_train in zip(token_lists, train_mask, strict=True)
        if is_train
        for t in tokens
    )
    total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_train,
            len(tokens),
            sum(t in counts for t in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[t] + 1) / total) for t in tokens),)
        for (doc_id, _), tokens, is_train in zip(
            rows, token_lists, train_mask, strict=True
        )
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows))
    actual = score_documents(
        docs_df, col("doc_id") < -4, cell_tokens=40_000, **FAST_SAMPLER_OPTIONS
    )
    columns = [
        "doc_id",
        "learned",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    ]
    actual = collect_sorted(actual, *columns)
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row[-1] < 0 for row in actual)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, rows):
    scored_df = score_documents(
        create_df(spark, rows), lit(False), burn_in=0, samples=1
    )
    assert collect_sorted(scored_df, "base_score", "score") == [(0, 0)] * len(rows)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_trigram_scores_are_zero_without_training_data(spark, rows):
    scored_df = score_documents(
        create_df(spark, rows), lit(False), order=3, burn_in=0, samples=1
    )
    assert collect_sorted(scored_df, "base_score", "score") == [(0, 0)] * len(rows)
