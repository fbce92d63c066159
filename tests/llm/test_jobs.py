"""Integration tests for the jobs and pipeline on the generated corpus, plus pipeline edge cases."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    ascii_lower,
    benchmark_hits,
    edge_case_rows,
    tokenize_words,
    spaced_words,
)
from tests.llm.test_token_counts import tokenizer_file, reference_token_counts
from tests.support.tables import assert_same_rows, collect_sorted
from wardstar.llm import jobs
from wardstar.llm.__main__ import main
from wardstar.operators import joins
from wardstar.plain_sql import load_statement
from wardstar.storage.scratch import store


@pytest.fixture
def source(sample_data) -> str:
    return str(sample_data / "sf0.01")


def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "benchmark_contamination", "near_duplicates"]
)
def test_cli_job_matches_reference_sql(spark, sample_data, tmp_path, name):
    source = str(sample_data / "sf0.001")
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(f"{source}/{view}.parquet").create_view(view)
        cursor = connection.execute(load_statement(name))
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    main([name, "--source", source, "--output", str(tmp_path / name)])
    result_df = spark.read.parquet(str(tmp_path / name))
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def test_source_mix_allocates_150_percent_of_corpus_by_cyclic_weights(spark, source):
    mix = jobs.source_mix(spark, source).collect()
    sizes = {
        row["doc_id"]: len(spaced_words(row["text"]))
        for row in table(source, "documents")
    }
    assert {row.doc_id: row.size for row in mix} == sizes
    sources = sorted({(row.source, row.source_size, row.target) for row in mix})
    assert sum(target for _, _, target in sources) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    scale = max(target / (5, 2, 1)[n % 3] for n, (_, _, target) in enumerate(sources))
    for n, (name, size, target) in enumerate(sources):
        source_rows = [row for row in mix if row.source == name]
        assert target == pytest.approx(min(2 * size, scale * (5, 2, 1)[n % 3]))
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [(jobs.toxicity_scores, "toxic", 5, 0), (jobs.quality_scores, "quality", 3, 1)],
)
def test_classifier_accuracy_and_recall_on_held_out_labels(
    spark, sample_data, job, label, folds, fold
):
    source = str(sample_data / "sf0.1")
    scored = {row.doc_id: row for row in job(spark, source).collect()}
    assert all(
        r.held_out == (zlib.crc32(b"%d" % n) % folds == fold) for n, r in scored.items()
    )
    confusion = Counter(
        (row[label], scored[row["doc_id"]].predicted)
        for row in table(source, "labels")
        if scored[row["doc_id"]].held_out
    )
    assert (confusion[0, 0] + confusion[1, 1]) / confusion.total() > 0.97, confusion
    assert all(
        confusion[n, n] > 0.85 * (confusion[n, 0] + confusion[n, 1]) for n in (0, 1)
    ), confusion


def test_license_mentions_counts_license_family_names(spark, source):
    labels_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    rows_by_id = {
        row.doc_id: row for row in jobs.license_mentions(spark, source).collect()
    }
    for document in table(source, "documents"):
        words, row = tokenize_words(document["text"]), rows_by_id[document["doc_id"]]
        mentions = {
            pos: label
            for name, label in labels_by_name.items()
            for pos, word in enumerate(words)
            if name.startswith(word)
            and words[pos : pos + name.count(" ") + 1] == name.split()
        }
        bounds = min(mentions, default=None), max(mentions, default=None)
        assert row[1:6] == (
            len(words),
            len(mentions),
            *bounds,
            ",".join(sorted({*mentions.values()})),
        )
        assert {*mentions.values()} <= {*row.labels.split(",")}
    assert any(row.labels == "cc-by-nc" for row in rows_by_id.values())


def test_document_tokens_flags_long_documents(spark, source):
    path = tokenizer_file(jobs.TOKENIZER)
    documents = table(source, "documents")
    counts = reference_token_counts(path, [row["text"] for row in documents])
    expected = [
        (row["doc_id"], n, n > 2048) for row, n in zip(documents, counts, strict=True)
    ]
    result_df = jobs.document_tokens(spark, source)
    assert collect_sorted(result_df, "doc_id", "n_tokens", "over_limit") == sorted(
        expected
    )


def test_language_model_outperforms_baseline_on_held_out_documents(spark, source):
    held_out = [
        row
        for row in jobs.language_model_scores(spark, source).collect()
        if row.held_out
    ]
    assert all(zlib.crc32(b"%d" % row.doc_id) % 7 == 2 for row in held_out)
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.3


def test_each_pipeline_stage_produces_expected_output(spark, source):
    docs_df = spark.read.parquet(f"{source}/documents.parquet")
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, source))
        results.append(docs_df.collect())
    raw, non_toxic, exact_deduped, near_deduped, decontaminated, mixed = results
    assert (
        set(raw)
        > set(non_toxic)
        > set(exact_deduped)
        > set(near_deduped)
        > set(decontaminated)
    )

    dropped_ids = {row.doc_id for row in set(raw) - set(non_toxic)}
    confusion = Counter(
        (row["toxic"], row["doc_id"] in dropped_ids) for row in table(source, "labels")
    )
    assert confusion[1, True] > 10 * confusion[1, False]
    assert confusion[0, False] > 200 * confusion[0, True]
    distinct_texts = {ascii_lower(row.text) for row in non_toxic}
    assert sorted(ascii_lower(row.text) for row in exact_deduped) == sorted(
        distinct_texts
    )
    items = [(row["item_id"], row["text"]) for row in table(source, "benchmark")]
    assert set(decontaminated) == {
        row for row in near_deduped if not benchmark_hits(row.text, items, 10)[0]
    }
    assert {row[:-1] for row in mixed} <= set(map(tuple, decontaminated))
    word_counts = [
        sum(len(spaced_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_pipeline_handles_edge_cases_without_broadcast_joins(
    spark, tmp_path, as_on_a_cluster, monkeypatch, rows
):
    monkeypatch.setattr(joins, "broadcaster", lambda table, limit: lambda df: df)
    ids, texts = ([row[col_idx] for row in rows] for col_idx in (0, 1))
    tables = {
        "documents": {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "source": pa.array([None] * len(rows), pa.string()),
            "score": pa.array(["extra"] * len(rows), pa.string()),
        },
        "labels": {
            "doc_id": pa.array([], pa.int64()),
            "toxic": pa.array([], pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": ["another text"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed_df.columns == [*tables["documents"], "copy"]
    expected_ids = [None, -(2**63), -7, -6, -5, -4] if rows else []
    assert collect_sorted(mixed_df.filter("copy = 1"), "doc_id", "score") == [
        (n, "extra") for n in expected_ids
    ]
