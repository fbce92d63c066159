"""Tests merge-tree deduplication against a dictionary-based reference implementation."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    ascii_lower,
    with_conflicting_columns,
    create_df,
    edge_case_rows,
    sha256,
)
from tests.support.tables import assert_same_rows
from wardstar.llm.exact_dedup import (
    ENTRY_DTYPE,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_runs,
)


def make_corpus_with_duplicates():
    rng = random.Random(1)
    texts = [
        rng.choice(["text", "TEXT", "téxt", "TÉXT"]) + str(n % 70) for n in range(400)
    ]
    rows = list(enumerate(texts + ["a third of all rows"] * 200)) + edge_case_rows()
    rows += [(None, "only without ids")] * 2 + [
        (-(2**63), "extreme"),
        (2**63 - 1, "extreme"),
    ]
    return rng.sample(rows, len(rows))


@pytest.mark.parametrize(
    ("keep", "ignore_case", "run_entries", "fan_in"),
    [("smallest", False, 100, 2), ("largest", True, 20, 4)],
)
def test_groups_duplicates_across_multiple_merge_passes(
    spark, keep, ignore_case, run_entries, fan_in
):
    rows = make_corpus_with_duplicates()
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256(ascii_lower(text) if ignore_case else text or "")].append(
            doc_id
        )
    select_id = min if keep == "smallest" else max
    expected = [
        (
            doc_id,
            select_id((i for i in ids if i is not None), default=None),
            len(ids),
            digest,
        )
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]

    actual = find_exact_duplicates(
        with_conflicting_columns(create_df(spark, rows)),
        keep=keep,
        ignore_case=ignore_case,
        run_entries=run_entries,
        fan_in=fan_in,
    ).collect()
    assert_same_rows(
        [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in actual], expected
    )
    assert sorted(row.text_sha256 for row in actual if row.kept) == sorted(
        ids_by_digest
    )
    assert all(row.doc_id == row.keep_id for row in actual if row.kept)


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    rows = make_corpus_with_duplicates()
    docs_df = with_conflicting_columns(create_df(spark, rows))
    deduped = drop_exact_duplicates(docs_df)
    assert deduped.columns == docs_df.columns
    deduped = [(row.doc_id, row.text) for row in deduped.collect()]
    assert Counter(text or "" for _, text in deduped) == Counter(
        {text or "" for _, text in rows}
    )
    assert set(deduped) <= set(rows)


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "same text", source) for source in ("web", "books", None)]
    dtypes = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    forward_result, reversed_result = (
        drop_exact_duplicates(
            create_df(spark, input_rows, **dtypes).coalesce(1)
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert len(forward_result) == 1 and forward_result == reversed_result


def test_equal_digests_merge_only_if_checksums_match():
    # Use a synthetic digest, since no real hash collision is known.
    def make_run(checksum: int, order: int) -> bytes:
        return np.array(
            [(b"d" * 36 + checksum.to_bytes(8), 0, order, 0, 1)], ENTRY_DTYPE
        ).tobytes()

    merged = merge_runs([make_run(1, 9), make_run(2, 5), make_run(1, 7)])
    assert merged[["order", "copies"]].tolist() == [(7, 2), (5, 1)]
