"""Tests exact license phrase matching and fuzzy notice matching within the edit distance limit."""

import random

import pytest

from tests.llm.support import (
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    tokenize_words,
    random_text,
)
from tests.support.tables import collect_sorted
from wardstar.llm.license_templates import NOTICES, Template, create_templates_df
from wardstar.llm.licenses import scan_licenses


def test_exact_phrases_match_sliding_window_reference(spark):
    rng = random.Random(1)
    phrases = [
        "w0",
        "w1 w1",
        "w0 w1 w0",
        "w1 w2 w1 w2 w1",
        "w2 w2 w2 w2",
        "second ending",
        "İ",
    ]
    templates = [Template(f"label {n}", phrase) for n, phrase in enumerate(phrases)]
    templates += [templates[0], Template(None, "w2"), Template("no words", "--")]
    rows = [
        (n, random_text(rng, n, 3).upper().replace(" ", "_\n")) for n in range(50)
    ] + edge_case_rows()

    actual = scan_licenses(
        with_conflicting_columns(create_df(spark, rows)),
        create_templates_df(spark, templates),
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words = tokenize_words(row.text)
        expected = sorted(
            (pos, pos + len(phrase_words), f"label {n}", phrase, 1.0)
            for n, phrase in enumerate(phrases)
            for phrase_words in [phrase.split()]
            for pos in range(len(words))
            if words[pos : pos + len(phrase_words)] == phrase_words
        )
        assert (row.n_words, [tuple(match) for match in row.matches]) == (
            len(words),
            expected,
        )
        assert (row.labels, row.score) == (
            sorted({match[2] for match in expected}),
            bool(expected),
        )


def test_fuzzy_matches_are_merged_across_diagonals_and_verified(spark):
    words = tokenize_words(
        next(notice.text for notice in NOTICES if notice.label == "mit")
    )
    edited = [
        *words[:7],
        "kindly",
        "and",
        *words[7:14],
        *words[15:21],
        "program",
        *words[22:],
    ]
    words_by_id = {
        1: ["some", "preamble", *edited, "and", "more"],
        2: words + words,
        3: words[3:],
        4: words[:12],
        5: words[:9] + words[14:19] + words[9:14] + words[19:],
    }
    result_df = scan_licenses(
        create_df(
            spark, [(n, " ".join(doc_words)) for n, doc_words in words_by_id.items()]
        )
    )
    notice_len = len(words)
    assert {
        row.doc_id: [
            (m.label, m.first_word, m.end_word, m.similarity) for m in row.matches
        ]
        for row in result_df.collect()
    } == {
        1: [("mit", 2, notice_len + 3, pytest.approx(1 - 4 / notice_len))],
        2: [("mit", 0, notice_len, 1), ("mit", notice_len, 2 * notice_len, 1)],
        3: [("mit", 0, notice_len - 3, pytest.approx(1 - 3 / notice_len))],
        4: [],
        5: [],
    }


def test_empty_tables(spark):
    assert scan_licenses(create_df(spark, [])).count() == 0
    result_df = scan_licenses(
        create_df(spark, [(1, "MIT License")]), create_templates_df(spark, [])
    )
    assert collect_sorted(result_df, "n_words", "labels", "score") == [(2, [], 0)]
