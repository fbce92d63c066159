"""A toxicity classifier over character n-grams that are scaled by naive Bayes log-count ratios.

Each text is represented as the set of its within-word n-grams, so a single insult is not diluted by
text length. An n-gram's feature value is the log ratio of its frequency in toxic and clean texts,
and a logistic regression is fitted on these (Wang and Manning, "Baselines and bigrams", ACL 2012).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    exp,
    log,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wardstar.llm import arrays, corpus
from wardstar.storage.scratch import store

_CHUNK_BYTES = 2**18
_MAX_PENDING_NGRAMS = 2**22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# The leading bits of a hash index a lookup table that cheaply filters out most unknown n-grams.
_PREFILTER_BITS = 20
_ROWS_PER_PARTITION = 20_000
# Critical value of the G-test for independence of an n-gram and the label, at p = 0.01.
_SIGNIFICANCE_THRESHOLD = 6.63


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of n-grams of the given lengths, with their log-odds weights."""

    lengths: tuple[int, ...]
    grams: np.ndarray
    weights: np.ndarray
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    lengths: tuple[int, ...] = (3, 4, 5, 6, 7, 8, 9),
    max_rows: int = 20_000,
    penalty: float = 10.0,
) -> ToxicityModel:
    """Train on the full text of up to ``max_rows`` documents labelled 0 or 1 in ``labels``.

    The vocabulary contains every n-gram whose frequency differs significantly between the classes.
    Class weights are balanced, and ``penalty`` is the L2 regularization strength relative to the
    summed loss.

    Null and conflicting labels are ignored. If no n-gram is significant, e.g. when a class is
    missing, the model predicts the smoothed fraction of toxic examples for every text. With no
    examples that is 1/3, so nothing is rejected.
    """
    examples = corpus.sample_labelled_documents(
        documents, labels, label_col, max_rows
    ).select("text", "label")
    num_examples, num_toxic = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    vocabulary = np.zeros(0, np.uint32)
    ratios = np.zeros(0)
    if 0 < num_toxic < num_examples:
        vocabulary, ratios = _compute_log_count_ratios(examples, lengths)
    if not len(vocabulary):
        return ToxicityModel(
            lengths,
            vocabulary,
            ratios,
            math.log((num_toxic + 0.5) / (num_examples - num_toxic + 1)),
        )

    class_weight = when(
        col("label") == 1, (num_examples - num_toxic) / num_toxic
    ).otherwise(1.0)
    vectors = _build_scaled_features(examples, lengths, vocabulary, ratios).withColumn(
        "weight", class_weight
    )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty / 2 / (num_examples - num_toxic),
        standardization=False,
        tol=1e-5,
    )
    # Fit on rows in a fixed order so that floating-point rounding is reproducible across runs.
    vectors = store(vectors).coalesce(math.ceil(num_examples / _ROWS_PER_PARTITION))
    model = regression.fit(vectors.sortWithinPartitions("label", "features"))
    return ToxicityModel(
        lengths, vocabulary, ratios * model.coefficients.toArray(), model.intercept
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, without a shuffle.

    A null or empty text, or one without a known n-gram, is scored by the intercept alone.
    """

    @arrow_udf("double")
    def predict_log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefilter = _build_prefilter(model.grams)
        for batch in batches:
            weight_sums = []
            for texts in arrays.chunk_texts(batch, _CHUNK_BYTES):
                text_indices, feature_indices = _find_known_ngrams(
                    texts, model.lengths, model.grams, prefilter
                )
                weight_sums.append(
                    np.bincount(
                        text_indices, model.weights[feature_indices], len(texts)
                    )
                )
            yield pa.array(np.concatenate(weight_sums) + float(model.intercept))

    # Mark the UDF nondeterministic so that Spark doesn't evaluate it twice when filtering on score.
    odds_against = exp(
        -predict_log_odds.asNondeterministic()(make_valid_utf8(corpus.text()))
    )
    return documents.withColumn("score", 1 / (1 + odds_against))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = score_toxicity(documents.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _compute_log_count_ratios(
    examples: DataFrame, lengths: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Count document frequencies per class and return the significant n-grams and their ratios."""

    def aggregate_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffer), return_counts=True)
        return pa.record_batch({"gram": keys >> 1, "label": keys & 1, "texts": counts})

    def count_ngrams(batches):
        buffer = []
        for chunk in arrays.rebatch_by_size(batches, _CHUNK_BYTES):
            text_indices, hashes = _extract_distinct_ngrams(chunk["text"], lengths)
            buffer.append(
                hashes << 1 | chunk["label"].to_numpy().astype(np.int64)[text_indices]
            )
            if sum(map(len, buffer)) > _MAX_PENDING_NGRAMS:
                yield aggregate_counts(buffer)
                buffer = []
        if buffer:
            yield aggregate_counts(buffer)

    def count_texts_with_label(label: int) -> Column:
        return F.sum(when(col("label") == label, col("texts")).otherwise(0))

    counts = store(
        examples.mapInArrow(count_ngrams, "gram long, label long, texts long")
        .groupBy("gram")
        .agg(
            count_texts_with_label(1).alias("toxic"),
            count_texts_with_label(0).alias("clean"),
        )
    )
    toxic, clean = col("toxic"), col("clean")
    toxic_fraction = (
        counts.agg((F.sum(toxic) + 1) / (F.sum(toxic + clean) + 2)).first()[0] or 0.5
    )
    # Smooth with two pseudocounts, split in proportion to the class totals, so that the log ratios
    # of rare n-grams shrink toward zero.
    ratio = log(toxic / toxic_fraction + 2) - log(clean / (1 - toxic_fraction) + 2)
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected)
        ).otherwise(0)
        for observed, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    significant = counts.filter(g_statistic > _SIGNIFICANCE_THRESHOLD)
    ratio_table = (
        significant.select("gram", ratio.alias("ratio")).toArrow().sort_by("gram")
    )
    return (
        ratio_table["gram"].to_numpy().astype(np.uint32),
        ratio_table["ratio"].to_numpy(),
    )


def _build_scaled_features(
    examples: DataFrame,
    lengths: tuple[int, ...],
    vocabulary: np.ndarray,
    ratios: np.ndarray,
) -> DataFrame:
    """Convert each example to a sparse vector of its n-grams' log-count ratios."""

    def vectorize(batches):
        prefilter = _build_prefilter(vocabulary)
        for chunk in arrays.rebatch_by_size(batches, _CHUNK_BYTES):
            text_indices, feature_indices = _find_known_ngrams(
                chunk["text"], lengths, vocabulary, prefilter
            )
            sizes = np.bincount(text_indices, minlength=len(chunk))
            sparse_fields = {
                "type": np.zeros(len(chunk), np.int8),
                "size": np.full(len(chunk), len(vocabulary), np.int32),
                "indices": arrays.lists_of(sizes, feature_indices.astype(np.int32)),
                "values": arrays.lists_of(sizes, ratios[feature_indices]),
            }
            vectors = pa.record_batch(sparse_fields).to_struct_array()
            yield pa.record_batch({"label": chunk["label"], "features": vectors})

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def _build_prefilter(vocabulary: np.ndarray) -> np.ndarray:
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> (32 - _PREFILTER_BITS)] = True
    return prefilter


def _find_known_ngrams(
    texts: pa.Array,
    lengths: tuple[int, ...],
    vocabulary: np.ndarray,
    prefilter: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and ``vocabulary`` index of each known n-gram, as parallel arrays."""
    text_indices, hashes = _extract_distinct_ngrams(texts, lengths, prefilter)
    feature_indices = np.minimum(
        np.searchsorted(vocabulary, hashes.astype(np.uint32)), len(vocabulary) - 1
    )
    is_known = vocabulary[feature_indices] == hashes
    return text_indices[is_known], feature_indices[is_known]


def _extract_distinct_ngrams(
    texts: pa.Array, lengths: tuple[int, ...], prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs, as parallel arrays.

    Text is lowercased, and punctuation and text boundaries are treated as spaces. An n-gram may
    begin or end with a space but has none inside.
    """
    padded = [
        f" {text} "
        for text in arrays.replace_punctuation(pc.utf8_lower(texts)).to_pylist()
    ]
    characters = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = arrays.lengths_to_segment_ids(
        np.array([len(text) for text in padded])
    )
    is_word_char = characters != ord(" ")
    in_word = np.ones(len(characters) + 1, bool)
    pairs = []
    hashes = np.ones(len(characters) + 1, np.uint32)
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] + characters[length - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        in_word = (
            in_word[:-1] & is_word_char[length - 2 : -1] if length > 2 else in_word[:-1]
        )
        if length in lengths:
            mask = in_word if length != 2 else is_word_char[:-1] | is_word_char[1:]
            if prefilter is not None:
                mask = mask & prefilter.take(hashes >> (32 - _PREFILTER_BITS))
            positions = np.flatnonzero(mask)
            pairs.append(text_indices[positions] << 32 | hashes[positions])
    pairs = arrays.distinct(np.concatenate(pairs))
    return pairs >> 32, pairs & 0xFFFFFFFF
