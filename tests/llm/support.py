"""Small test corpora and pure Python reference implementations of the operators."""

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row Document size copies score LABEL label_ kept block carried words spans item_ids runs data"
    " once node gram place labels _decision _fields _earlier _lines _words"
).split() + ["odd.name"]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(rng: random.Random, length: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(length))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and long texts with null, extreme and duplicate IDs."""
    long_text = random_text(random.Random(7), 60_000, 100_000)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-4, "ÉCOLE École école İ K 😀 é \x00 \x1c x y"),
        (-5, "écolE école école İ K 😀 é \x00 \x1c x y"),
        (-6, "The same row was delivered twice in one batch"),
        (-6, "The same row was delivered twice in one batch"),
        (-6, "and its id was also given to another text"),
        (None, "the same ROW was delivered twice in one batch"),
        (None, "nobody has this text but a row without an id"),
        (None, None),
        (-(2**63), long_text + " first ending"),
        (2**63 - 1, long_text + " second ending"),
        (-7, "z" * 5_000),
    ]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **dtypes: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given column types, defaulting to ``doc_id`` and ``text``."""
    schema = pa.schema(dtypes or {"doc_id": pa.int64(), "text": pa.string()})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def benchmark_hits(
    text: str | None, items: Iterable[tuple], window: int
) -> tuple[set[int], list[str]]:
    """Return the word positions covered by benchmark n-grams and the IDs of the matching items."""
    words = tokenize_words(text)
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_ids_by_ngram[tuple(item_words[start : start + window])].add(item_id)
    hit_positions, matched_ids = set(), set()
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(words) - width + 1):
            if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                hit_positions.update(range(start, start + width))
                matched_ids |= item_ids_by_ngram[ngram]
    return hit_positions, sorted(
        str(item_id) for item_id in matched_ids if item_id is not None
    )


def brute_force_clusters(
    rows: Sequence[tuple], threshold: float, width: int
) -> list[tuple]:
    """Cluster rows by all-pairs Jaccard similarity.

    Return each row's ID, shingle count, smallest ID in its connected component, and degree.
    """
    shingles = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    ratio = Fraction(str(threshold))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= ratio * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged

    def get_min_id(cluster: set[int]) -> int | None:
        return min(
            (rows[n][0] for n in cluster), key=lambda i: math.inf if i is None else i
        )

    return [
        (rows[n][0], len(shingles[n]), get_min_id(clusters[n]), degrees[n])
        for n in range(len(rows))
    ]


def expected_deleted_lines(
    texts: Sequence[str | None], min_lines: int, min_chars: int
) -> list[set[int]]:
    """Return each text's line numbers in duplicate spans, excluding the first occurrence.

    ``texts`` must be in order of precedence.
    """
    trimmed = (
        [line.strip(" \t\r") for line in (text or "").split("\n")] for text in texts
    )
    nonblank = [
        [(line_no, line) for line_no, line in enumerate(lines) if line]
        for lines in trimmed
    ]
    occurrences = defaultdict(list)
    for doc_idx, lines in enumerate(nonblank):
        for start in range(len(lines)):
            for length in range(1, min(min_lines, len(lines) - start) + 1):
                span = tuple(line for _, line in lines[start : start + length])
                if length == min_lines or sum(map(len, span)) >= min_chars:
                    occurrences[span].append((doc_idx, start))
                    break

    deleted = [set() for _ in texts]
    for span, positions in occurrences.items():
        length = len(span)
        while (
            len(positions) > 1
            and all(
                start + length < len(nonblank[doc_idx]) for doc_idx, start in positions
            )
            and len(
                {nonblank[doc_idx][start + length][1] for doc_idx, start in positions}
            )
            == 1
        ):
            length += 1
        for doc_idx, start in positions[1:]:
            first = nonblank[doc_idx][start][0]
            last = nonblank[doc_idx][start + length - 1][0]
            deleted[doc_idx].update(range(first, last + 1))
    return deleted
