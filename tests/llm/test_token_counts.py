"""Tests that token counts summed over pre-tokens match the tokenizer library's full-text counts."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from tests.llm.support import with_conflicting_columns, create_df, edge_case_rows
from tests.support.tables import assert_same_rows
from wardstar.llm import token_counts
from wardstar.llm.token_counts import count_tokens

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x1c\x85  ́▁'Σς😀中1.",
    *[
        "word",
        "Word",
        "'s",
        "'ll",
        "234",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ],
    *["<s>", "</s>"],
]


def tokenizer_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path: Path, texts: list[str]) -> list[int]:
    if path.suffix == ".model":
        return list(
            map(len, sentencepiece.SentencePieceProcessor(str(path)).encode(texts))
        )
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "_PRE_TOKENS_PER_SHARD", 30_000)
    rng, path = random.Random(1), tokenizer_file(name)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=n % 30))) for n in range(1500)
    ] + edge_case_rows()
    counts = reference_token_counts(path, [text or "" for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(rows, counts, strict=True)
    ]
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, rows)), path, block_bytes=20_000
    )
    assert_same_rows(counts_df.collect(), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, rows):
    counts_df = count_tokens(
        create_df(spark, rows), tokenizer_file("word_bpe_49k.json")
    )
    assert_same_rows(counts_df.collect(), [(doc_id, 0, 0) for doc_id, _ in rows])


def test_rejects_tokenizer_that_merges_across_whitespace(spark, tmp_path):
    path = tmp_path / "whole_texts.json"
    tokenizers.Tokenizer(tokenizers.models.WordLevel({"?": 0}, unk_token="?")).save(
        str(path)
    )
    with pytest.raises(ValueError, match="merges across white space"):
        count_tokens(create_df(spark, []), path)
