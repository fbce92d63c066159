"""A document quality classifier based on dictionary compression.

One Zstandard dictionary is trained on good text and one on bad. A document's *margin* is its
compressed size with the bad dictionary minus that with the good one, per byte of text. A sigmoid,
fitted on examples held out from both dictionaries, converts the margin into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exp,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from wardstar.llm import corpus

# Compress in chunks, or a long text would match its own earlier content instead of the dictionary.
PIECE_BYTES = 1024
_COMPRESSION_LEVEL = 3
_SEGMENT_BYTES, _MATCH_BYTES = 200, 6


@dataclass(frozen=True)
class QualityModel:
    """The two dictionaries, and the coefficients that map a margin to the log odds of good text."""

    bad: bytes
    good: bytes
    slope: float
    intercept: float


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_rows: int = 20_000,
    max_pieces: int = 8192,
    good_bytes: int = 2**18,
    bad_bytes: int = 2**13,
) -> QualityModel:
    """Train a model on up to ``max_rows`` documents labelled 0 (bad) or 1 (good) in ``labels``.

    A third are held out for calibration. From the rest, up to ``max_pieces`` chunks per class are
    used to train dictionaries of up to ``good_bytes`` and ``bad_bytes``. The bad dictionary is
    small because bad text follows a few recurring patterns, and a larger one would also learn
    ordinary vocabulary.

    Null and conflicting labels are ignored. Unless the calibration set contains both classes, every
    document's score is the smoothed fraction of good examples, or 0.5 if the set is empty.
    """
    examples = corpus.sample_labelled_documents(documents, labels, label, max_rows)
    is_calibration = pmod(xxhash64("text"), lit(3)) == 0
    bad_dict, good_dict = (
        _build_compression_dictionary(
            examples.filter(~is_calibration & (col("label") == value)), max_pieces, size
        )
        for value, size in ((0, bad_bytes), (1, good_bytes))
    )
    margins = examples.filter(is_calibration).select(
        _compression_margin(bad_dict, good_dict).alias("margin"), "label"
    )
    calibration_set = (
        margins.limit(max_rows).toArrow().sort_by("label").sort_by("margin")
    )
    coefficients = fit_sigmoid(
        calibration_set["margin"].to_numpy(), calibration_set["label"].to_numpy() == 1
    )
    return QualityModel(bad_dict, good_dict, *coefficients)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``margin`` and ``score``, the probability that the text is good, without a shuffle.

    The whole text is scored. A null or empty text has a margin of zero.
    """
    log_odds = col("margin") * model.slope + model.intercept
    with_margin = documents.withColumn(
        "margin", _compression_margin(model.bad, model.good)
    )
    return with_margin.withColumn("score", 1 / (1 + exp(-log_odds)))


def fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept for Platt scaling, using Newton's method with step halving.

    Targets are smoothed away from 0 and 1, which keeps the slope finite for separable classes.
    """
    if not len(margins):
        return 0.0, 0.0
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        return (
            np.logaddexp(0, design @ coefficients) - targets * (design @ coefficients)
        ).sum()

    coefficients = np.zeros(2)
    while True:
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T @ (design * (probabilities * (1 - probabilities))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (targets - probabilities))[0]
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        if loss(coefficients) - loss(coefficients + step) < 1e-12:
            return float(coefficients[0]), float(coefficients[1])
        coefficients += step


def _build_compression_dictionary(
    examples: DataFrame, max_chunks: int, dict_size: int
) -> bytes:
    """Train a dictionary on distinct chunks, sampled by hash from anywhere in the texts."""
    binary_texts = examples.select(col("text").cast("binary").alias("data"))
    starts = sequence(lit(1), length("data"), lit(PIECE_BYTES))
    chunk_array = transform(starts, lambda start: substring("data", start, PIECE_BYTES))
    chunks = binary_texts.filter(length("data") > 0).select(
        explode(chunk_array).alias("piece")
    )
    sampled = chunks.distinct().orderBy(xxhash64("piece")).limit(max_chunks)
    chunks = sampled.toArrow()["piece"].to_pylist()
    dict_size = min(dict_size, sum(map(len, chunks)) // 4)
    try:
        options = {"k": _SEGMENT_BYTES, "d": _MATCH_BYTES, "level": _COMPRESSION_LEVEL}
        return zstandard.train_dictionary(dict_size, chunks, **options).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return b"".join(chunks)[:dict_size]


def _compression_margin(bad_dict: bytes, good_dict: bytes) -> Column:
    @arrow_udf("double")
    def margin_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_with_bad, compress_with_good = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (bad_dict, good_dict)
        )

        def compute_margin(data: bytes) -> float:
            chunks = (
                data[start : start + PIECE_BYTES]
                for start in range(0, len(data), PIECE_BYTES)
            )
            bytes_saved = sum(
                len(compress_with_bad(chunk)) - len(compress_with_good(chunk))
                for chunk in chunks
            )
            return bytes_saved / max(len(data), 1)

        for texts in batches:
            yield pa.array(
                [compute_margin(data.as_py()) for data in texts], pa.float64()
            )

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    return margin_udf.asNondeterministic()(corpus.text().cast("binary"))
