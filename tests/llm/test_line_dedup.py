"""Tests for suffix array ordering and removal of repeated line runs after their first occurrence."""

import random
from os.path import commonprefix

import pyarrow as pa

from tests.llm.support import (
    with_conflicting_columns,
    expected_deleted_lines,
    create_df,
    edge_case_rows,
)
from tests.support.tables import assert_same_rows, collect_sorted
from wardstar.llm import jobs
from wardstar.llm.line_dedup import delete_repeated_runs
from wardstar.llm.suffix_array import build_suffix_array


def test_suffix_ranks_and_lcp_match_naive_sort(spark):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 5, 2**40], k=rng.randint(1, 9)) for _ in range(25)
    ] + [[5] * 8]
    df = create_df(
        spark, enumerate(sequences), sequence=pa.int64(), symbols=pa.list_(pa.int64())
    )
    suffixes_df, lcp_df = build_suffix_array(df, direct=2)

    positions = [
        (n, offset)
        for n, symbols in enumerate(sequences)
        for offset in range(len(symbols))
    ]
    sorted_suffixes = sorted(sequences[n][offset:] for n, offset in positions)
    expected = [
        (n, offset, sorted_suffixes.index(sequences[n][offset:]))
        for n, offset in positions
    ]
    assert collect_sorted(suffixes_df, "sequence", "offset", "rank") == expected
    assert dict(lcp_df.collect()) == {
        rank: len(commonprefix(sorted_suffixes[rank - 1 : rank + 1]))
        for _, _, rank in expected
    }


def test_deletions_match_brute_force_search(spark):
    rng = random.Random(2)
    lines = [
        "a",
        "b",
        "c",
        " a\r",
        "",
        "\t",
        "middling",
        "a line that is long enough",
        "é😀",
    ]
    texts = [
        "\n".join(
            rng.choice([*lines, f"unique {n} {i}"]) for i in range(rng.randint(1, 8))
        )
        for n in range(150)
    ]
    long_text = "\n".join(f"line {n}" for n in range(30_000))
    texts += [
        texts[3],
        texts[3],
        long_text + "\na\nb\nc",
        "line 7\nline 8\n\nline 9\nend",
    ]
    texts.append("b\n" * 7)
    expected = []
    for n, (text, deleted) in enumerate(
        zip(texts, expected_deleted_lines(texts, 3, 16), strict=True)
    ):
        remaining = [
            line for i, line in enumerate(text.split("\n")) if text and i not in deleted
        ]
        expected.append(
            (n, len(remaining) + len(deleted), len(deleted), "\n".join(remaining))
        )
    assert expected[-2][1:] == (5, 4, "end") and sum(row[2] for row in expected) > 100

    documents_df = create_df(spark, list(enumerate(texts))[::-1])
    deduped_df = delete_repeated_runs(documents_df, min_lines=3, min_chars=16)
    assert (
        collect_sorted(deduped_df, "doc_id", "n_lines", "n_deleted", "text") == expected
    )


def test_preserves_edge_case_rows_and_records_run_origin(spark):
    rows = [
        (None, "x\ny"),
        (1, "own\nx\ny\nend"),
        (1, "own\nx\ny\nend"),
        (2, "p\nq"),
        (3, "p\nq"),
    ]
    documents_df = with_conflicting_columns(create_df(spark, rows + edge_case_rows()))
    deduped_rows = delete_repeated_runs(documents_df, min_lines=1).collect()
    expected = [(None, "x\ny"), (1, "own\nend"), (1, "own\nend"), (2, "p\nq"), (3, "")]
    assert_same_rows(
        [(row.doc_id, row.text) for row in deduped_rows], expected + edge_case_rows()
    )
    runs = {
        row.doc_id: [tuple(run) for run in row.runs] for row in deduped_rows if row.runs
    }
    assert runs == {1: [(1, 2, None)], 3: [(0, 1, 2)]}
    assert all(row.n_lines == 0 for row in deduped_rows if row.doc_id in (-1, -2))


def test_job_removes_duplicate_lines_of_any_length(spark, tmp_path):
    texts = [
        "one\nMenu\ntwo",
        "three\nMenu\nfour\nthree",
        "a\nb",
        "a\nb",
        "five\na\nb\nsix",
    ]
    create_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    deduped_df = jobs.deduplicated_lines(spark, str(tmp_path))
    assert collect_sorted(deduped_df, "doc_id", "n_deleted", "n_runs", "text") == [
        (0, 0, 0, "one\nMenu\ntwo"),
        (1, 2, 2, "three\nfour"),
        (2, 0, 0, "a\nb"),
        (3, 2, 1, ""),
        (4, 2, 1, "five\nsix"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert delete_repeated_runs(create_df(spark, [])).count() == 0
