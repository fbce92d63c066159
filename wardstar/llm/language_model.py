"""Scores documents with a hierarchical Pitman-Yor n-gram language model.

The model uses the Chinese restaurant process representation: each context word has a restaurant
whose customers are the tokens that follow it. Each table contributes one customer to a shared
parent (unigram) restaurant, whose base distribution is uniform over the vocabulary plus one unknown
word (Teh, "A hierarchical Bayesian language model based on Pitman-Yor processes", ACL 2006). Gibbs
sweeps resample both levels, and predictive probabilities are averaged over the post-burn-in sweeps.

Neither the model nor the vocabulary is pruned, collected or broadcast. The vocabulary is
partitioned into *stripes*, and bigrams into a grid of *cells* keyed by (context stripe, word
stripe). This limits skew, since even a frequent context such as "the" is spread over a row of
cells. Each sweep resamples the bigram table counts per cell, then aggregates them by stripe and
resamples the parent.

A trigram model adds a restaurant for each two-word *history*, whose tables are the customers in the
restaurant of its last word. Trigrams are partitioned by their last two words, so a history also
spans a row of cells. Its table counts are aggregated in separate shards after each sweep.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from wardstar.llm import arrays, blocks, corpus, restaurants
from wardstar.llm.blocks import (
    answer_packed,
    gather_reply_column,
    first_row,
    concat_message_column,
)
from wardstar.operators.joins import union_all
from wardstar.storage.scratch import store, stored_briefly

# Words are never empty, so this is a safe end-of-text marker. It is also the first token's context.
_END_TOKEN = ""
_PARENT_STRENGTH = 1.0

_ENCODED_BLOCKS_SCHEMA = (
    "block long, carried array<struct<doc_id: long, learned: boolean>>, stream binary, ids binary,"
    " n_known array<long>, base_score array<double>"
)
_BIGRAM_CELLS_SCHEMA = "shard long, pairs binary, once long, twice long"
_TRIGRAM_CELLS_SCHEMA = (
    "block long, pairs binary, triples binary, histories binary, once long, twice long,"
    " triples_once long, triples_twice long"
)
_SAMPLES_SCHEMA = (
    "block long, drawn binary, tallies array<struct<stripe: long, tally: binary>>"
)
_STRIPES_SCHEMA = (
    "sweep long, stripe long, seating binary, orders long, parent_tables long,"
    " evidence array<double>"
)
_PREDICTIONS_SCHEMA = f"{blocks.ADDRESS_SCHEMA}, log10 binary"
_SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class _SweepState:
    """Hyperparameters and global counts shared by all tasks after a Gibbs sweep."""

    seed: int
    stripes: int
    known_words: int
    discount: float
    parent_discount: float
    number: int = -1
    strength: float = 1.0
    orders: int = 0
    parent_tables: int = 0
    history_discount: float = 0.5
    history_strength: float = 1.0

    def rng(self, purpose: str, partition_id: int = 0) -> np.random.Generator:
        """Return a random generator that is deterministic across tasks and retries."""
        return np.random.default_rng(
            [self.seed, self.number + 1, partition_id, *purpose.encode()]
        )


class _Seating(NamedTuple):
    """Customer and table counts for each word in a stripe.

    ``customers`` and ``tables`` are the totals for the word as a context. ``orders`` and
    ``parent_tables`` are its customer and table counts in the parent restaurant.
    """

    customers: np.ndarray
    tables: np.ndarray
    orders: np.ndarray
    parent_tables: np.ndarray


@corpus.frees_shuffles
def score_documents(
    documents: DataFrame,
    train_condition: Column,
    *,
    order: int = 2,
    burn_in: int = 4,
    samples: int = 3,
    seed: int = 0,
    cell_tokens: int = 2_000_000,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``train_condition`` is true, and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each output
    row has ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (the log10 probability of its text), ``perplexity``, and
    ``base_score`` from an add-one unigram baseline. Scores are deterministic for the same rows and
    seed. ``order`` is 2 for a bigram model or 3 for a trigram model.

    Null or empty text yields only the end token. A null condition is treated as false. Duplicate
    rows are kept for both training and scoring. With no training data, every token maps to the
    unknown word and both scores are 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("need burn_in >= 0 and samples >= 1")
    if order not in (2, 3):
        raise ValueError("the order is 2 or 3")
    metadata = struct(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(train_condition, lit(False)).alias("learned"),
    )
    schema = (
        "stream binary, words binary, counts binary, tokens long, train_tokens long"
    )
    tokenized = blocks.encode_blocks(
        documents, metadata, _tokenize, schema, block_bytes
    )
    with stored_briefly(tokenized) as token_blocks:
        total_tokens, train_tokens = _sum_columns(
            token_blocks, "tokens", "train_tokens"
        )
        n_stripes = max(math.ceil(math.sqrt(total_tokens / cell_tokens)), 1)
        with stored_briefly(_assign_word_ids(token_blocks, n_stripes**2)) as word_ids:
            vocab_size, n_singletons, n_doubletons = _sum_columns(
                word_ids, "known", "once", "twice"
            )
            apply_ids = partial(
                _apply_word_ids, n_stripes**2, train_tokens + vocab_size + 1
            )
            streams = token_blocks.select("block", "carried", "stream", "words")
            encoded = store(
                blocks.map_with_replies(
                    streams, word_ids, apply_ids, _ENCODED_BLOCKS_SCHEMA
                )
            )

    request_columns = ["context", "word", "earlier"][:order] + ["count"]
    ngrams = blocks.ask(
        encoded.select("block", "carried", "stream", "ids"),
        partial(_build_ngram_requests, n_stripes, order),
        ", ".join(f"{name} binary" for name in request_columns),
    ).groupBy("shard")
    parent_discount = restaurants.estimate_discount(n_singletons, n_doubletons)
    init_state = partial(
        _SweepState, seed, n_stripes, vocab_size, parent_discount=parent_discount
    )
    predict = _predict_bigrams if order == 2 else _predict_trigrams
    predictions = store(predict(ngrams, init_state, burn_in, samples))
    scores = blocks.map_with_replies(
        encoded, predictions, partial(_score_block, n_stripes, order), _SCORES_SCHEMA
    )
    return scores.withColumns(
        {
            "train_tokens": lit(train_tokens).cast("long"),
            "perplexity": F.pow(10, -col("score") / col("n_tokens")),
        }
    )


def _sum_columns(rows: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in rows.agg(*map(F.sum, columns)).first()]


def _training_mask(metadata: pa.StructArray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(metadata.field("learned").to_numpy(zero_copy_only=False), lengths)


def _tokenize(rows: pa.RecordBatch) -> dict:
    lengths, tokens, vocabulary = arrays.tokenize_whitespace(rows["text"])
    tokens = np.insert(tokens + 1, np.cumsum(lengths), 0)
    lengths = lengths + 1
    vocabulary = pa.concat_arrays([pa.array([_END_TOKEN], vocabulary.type), vocabulary])
    counts = np.bincount(
        tokens[_training_mask(rows["carried"], lengths)], minlength=len(vocabulary)
    )
    return {
        "stream": arrays.pack(lengths, tokens),
        "words": arrays.pack_strings(vocabulary),
        "counts": arrays.pack(counts),
        "tokens": len(tokens),
        "train_tokens": int(counts.sum()),
    }


def _assign_word_ids(token_blocks: DataFrame, n_shards: int) -> DataFrame:
    """Return a corpus-wide ``id`` and a training ``count`` for each word in each block.

    Each shard ranks its words by descending frequency, and the ranks are interleaved across shards.
    IDs are therefore nearly contiguous, and small for the words that are shuffled most often.
    """

    def build_requests(block: dict) -> tuple[np.ndarray, dict]:
        words, (counts,) = arrays.unpack_strings(block["words"]), arrays.unpack(
            block["counts"]
        )
        payload = {"word": words, "count": counts.astype(np.int32)}
        return arrays.hash_strings(words) % n_shards, payload

    def assign_ids(messages: pa.Table) -> pa.Table:
        words = concat_message_column(messages, "word").dictionary_encode()
        inverse = words.indices.to_numpy()
        counts = arrays.sum_by_group(
            inverse, concat_message_column(messages, "count").to_numpy()
        )
        sort_indices = pc.sort_indices(
            pa.table({"count": counts, "word": words.dictionary}),
            [("count", "descending"), ("word", "ascending")],
        )
        ids = (
            np.argsort(sort_indices.to_numpy()) * n_shards
            + messages["shard"][0].as_py()
        )
        replies = answer_packed(messages, id=ids[inverse], count=counts[inverse])
        frequency_masks = {
            "known": counts > 0,
            "once": counts == 1,
            "twice": counts == 2,
        }
        for name, mask in frequency_masks.items():
            padded_total = np.pad([mask.sum()], (0, len(replies) - 1))
            replies = replies.append_column(name, pa.array(padded_total))
        return replies

    request_schema = "word array<string>, count binary"
    reply_schema = "id binary, count binary, known long, once long, twice long"
    requests = blocks.ask(
        token_blocks.select("block", "words", "counts"), build_requests, request_schema
    )
    return requests.groupBy("shard").applyInArrow(
        assign_ids, f"{blocks.ADDRESS_SCHEMA}, {reply_schema}"
    )


def _apply_word_ids(
    n_shards: int, smoothed_total: int, block: dict, replies: pa.Table
) -> pa.Table:
    lengths, tokens = arrays.unpack(block["stream"])
    shards = arrays.hash_strings(arrays.unpack_strings(block["words"])) % n_shards
    ids = gather_reply_column(replies, "id", shards)
    counts = gather_reply_column(replies, "count", shards)
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "block": [block["block"]],
            "carried": arrays.lists_of([len(lengths)], block["carried"]),
            "stream": [block["stream"]],
            "ids": [arrays.pack(ids)],
            "n_known": [np.add.reduceat((counts > 0)[tokens], starts, dtype=np.int64)],
            "base_score": [
                np.add.reduceat(np.log10((counts + 1) / smoothed_total)[tokens], starts)
            ],
        }
    )


class _Ngrams(NamedTuple):
    """The cells and cell-local keys of a block's distinct n-grams, and each token's n-gram index."""

    cells: np.ndarray
    keys: dict[str, np.ndarray]
    of_token: np.ndarray
    lengths: np.ndarray


def _extract_ngrams(block: dict, n_stripes: int, order: int) -> _Ngrams:
    (lengths, tokens), (ids,) = arrays.unpack(block["stream"]), arrays.unpack(
        block["ids"]
    )
    prev_tokens, extra_keys = np.roll(tokens, 1), {}
    contexts, words, ngram_idx = arrays.distinct_pairs(prev_tokens, tokens)
    if order == 3:
        # Histories must not cross document boundaries.
        first_words = np.where(prev_tokens == 0, 0, np.roll(prev_tokens, 1))
        bigram_idx, first_words, ngram_idx = arrays.distinct_pairs(
            ngram_idx, first_words
        )
        contexts = contexts[bigram_idx]
        words = words[bigram_idx]
        extra_keys = {"earlier": ids.astype(np.int32)[first_words]}
    local_ids, stripe_ids = (
        part.astype(np.int32) for part in np.divmod(ids, n_stripes)
    )
    cells = stripe_ids[contexts] * n_stripes + stripe_ids[words]
    keys = {"context": local_ids[contexts], "word": local_ids[words], **extra_keys}
    return _Ngrams(cells, keys, ngram_idx, lengths)


def _build_ngram_requests(
    n_stripes: int, order: int, block: dict
) -> tuple[np.ndarray, dict]:
    ngrams = _extract_ngrams(block, n_stripes, order)
    train_ngram_idx = ngrams.of_token[_training_mask(block["carried"], ngrams.lengths)]
    counts = np.bincount(train_ngram_idx, minlength=len(ngrams.cells)).astype(np.int32)
    return ngrams.cells, ngrams.keys | {"count": counts}


def _predict_bigrams(
    pairs: GroupedData, start: Callable, burn_in: int, samples: int
) -> DataFrame:
    """Fit a bigram model and return the log10 probabilities of each block's bigrams."""
    cells = store(pairs.applyInArrow(_count_bigrams, _BIGRAM_CELLS_SCHEMA))
    initial_state = start(
        restaurants.estimate_discount(*_sum_columns(cells, "once", "twice"))
    )
    sweeps, seatings = zip(
        *list(_run_gibbs_sweeps(cells, initial_state, burn_in + samples))[burn_in:],
        strict=True,
    )
    cogrouped = pairs.cogroup(
        _replicate_to_cells(seatings, initial_state.stripes).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        partial(_predict_bigram_cell, sweeps), _PREDICTIONS_SCHEMA
    )


def _aggregate_cell_bigrams(messages: pa.Table) -> tuple[np.ndarray, ...]:
    """Deduplicate a cell's bigrams into contexts, words, training counts and inverse indices."""
    *bigrams, counts = (
        concat_message_column(messages, name).to_numpy()
        for name in ("context", "word", "count")
    )
    contexts, words, inverse = arrays.distinct_pairs(*bigrams)
    return contexts, words, arrays.sum_by_group(inverse, counts), inverse


def _count_bigrams(messages: pa.Table) -> pa.Table:
    """Count a cell's bigrams. Singletons always have one table, so only their totals are stored."""
    contexts, words, counts, _ = _aggregate_cell_bigrams(messages)
    totals = {"once": [(counts == 1).sum()], "twice": [(counts == 2).sum()]}
    packed = _pack_bigrams(contexts, words, counts)
    return pa.table({"shard": messages["shard"][:1], "pairs": [packed], **totals})


def _pack_bigrams(contexts: np.ndarray, words: np.ndarray, counts: np.ndarray) -> bytes:
    is_singleton = counts == 1
    is_repeated = counts > 1
    return arrays.pack(
        contexts[is_repeated],
        words[is_repeated],
        counts[is_repeated],
        np.bincount(contexts[is_singleton]),
        np.bincount(words[is_singleton]),
    )


def _run_gibbs_sweeps(
    cells: DataFrame, sweep: _SweepState, n_sweeps: int
) -> Iterator[tuple[_SweepState, DataFrame]]:
    """Yield the state and stored seating initially (one table per bigram) and after each sweep."""
    counts_schema = "stripe long, tally binary"
    by_cell = cells.select("shard", "pairs").groupBy("shard")
    partial_counts = by_cell.applyInArrow(
        lambda cell: _reseat_cell(sweep, cell, None), counts_schema
    )
    for _ in range(n_sweeps + 1):
        sweep, seating = _finalize_sweep(sweep, partial_counts)
        yield sweep, seating
        cogrouped = by_cell.cogroup(
            _replicate_to_cells([seating], sweep.stripes).groupBy("shard")
        )
        partial_counts = cogrouped.applyInArrow(
            partial(_reseat_cell, sweep), counts_schema
        )


def _finalize_sweep(
    sweep: _SweepState, partial_counts: DataFrame, materialize: Callable = store
) -> tuple[_SweepState, DataFrame]:
    """Aggregate cell counts by stripe, then resample the parent and the context strength."""
    seating = materialize(
        partial_counts.groupBy("stripe").applyInArrow(
            _make_parent_reseater(sweep), _STRIPES_SCHEMA
        )
    )
    totals = seating.drop("seating").toArrow().sort_by("stripe")
    log_likelihood = np.sum(totals["evidence"].to_pylist(), axis=0)
    next_state = replace(
        sweep,
        number=sweep.number + 1,
        strength=restaurants.sample_strength(log_likelihood, sweep.rng("strength")),
        orders=sum(totals["orders"].to_pylist()),
        parent_tables=sum(totals["parent_tables"].to_pylist()),
    )
    return next_state, seating


def _replicate_to_cells(seatings: Sequence[DataFrame], n_stripes: int) -> DataFrame:
    """Replicate each stripe's seating to every cell in its grid row and column."""
    stripe = col("stripe")
    all_stripes = sequence(lit(0), lit(n_stripes - 1))
    cells = array_union(
        transform(all_stripes, lambda other: stripe * n_stripes + other),
        transform(all_stripes, lambda other: other * n_stripes + stripe),
    )
    return union_all(seatings).select(
        explode(cells).alias("shard"), "sweep", "stripe", "seating"
    )


def _get_seating(seatings: pa.Table, sweep: _SweepState, stripe: int) -> _Seating:
    """Return a stripe's count vectors. Each has a trailing zero for out-of-vocabulary words."""
    sweep_numbers = seatings["sweep"].to_numpy()
    stripe_ids = seatings["stripe"].to_numpy()
    (row,) = np.flatnonzero((sweep_numbers == sweep.number) & (stripe_ids == stripe))
    return _Seating(*arrays.unpack(seatings["seating"][row].as_py()))


def _sample_cell_tables(
    sweep: _SweepState,
    seatings: pa.Table,
    cell: int,
    contexts: np.ndarray,
    words: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Sample the next sweep's table counts for a cell's repeated bigrams."""
    row, column = divmod(cell, sweep.stripes)
    # Words are ordered by frequency, so slice off the long tail of singletons, which needs no samples.
    tables = _get_seating(seatings, sweep, row).tables[: contexts.max(initial=0) + 1]
    word_seating = (
        vector[: words.max(initial=0) + 1]
        for vector in _get_seating(seatings, sweep, column)
    )
    rng = sweep.rng("openness", row)
    auxiliary = restaurants.sample_auxiliary_variable(
        tables, sweep.discount, sweep.strength, rng
    )
    # Also sample the parent distribution around its predictive mean. Otherwise a rare word's
    # table count would be self-reinforcing.
    concentration = _PARENT_STRENGTH + sweep.orders
    expected = _parent_predictive(sweep, _Seating(*word_seating))
    parent_probs = (
        sweep.rng("parent", column).gamma(expected * concentration) / concentration
    )
    rates = auxiliary[contexts] * parent_probs[words]
    return restaurants.sample_table_counts(
        counts, rates, sweep.discount, sweep.rng("tables", cell)
    )


def _parent_predictive(sweep: _SweepState, seating: _Seating) -> np.ndarray:
    return restaurants.predictive_probability(
        seating.orders,
        seating.parent_tables,
        sweep.orders,
        sweep.parent_tables,
        sweep.parent_discount,
        _PARENT_STRENGTH,
        1 / (sweep.known_words + 1),
    )


def _bigram_predictive(
    sweep: _SweepState,
    seatings: pa.Table,
    cell: int,
    contexts: np.ndarray,
    words: np.ndarray,
    customers: np.ndarray,
    tables: np.ndarray,
) -> np.ndarray:
    context_seating, word_seating = (
        _get_seating(seatings, sweep, stripe) for stripe in divmod(cell, sweep.stripes)
    )
    return restaurants.predictive_probability(
        customers,
        tables,
        context_seating.customers.take(contexts, mode="clip"),
        context_seating.tables.take(contexts, mode="clip"),
        sweep.discount,
        sweep.strength,
        _parent_predictive(sweep, word_seating).take(words, mode="clip"),
    )


def _reseat_cell(
    sweep: _SweepState, cells: pa.Table, seatings: pa.Table | None
) -> pa.Table:
    cell = first_row(cells)
    bigrams = arrays.unpack(cell["pairs"])
    contexts, words, counts = bigrams[:3]
    tables = np.ones_like(counts)
    if seatings is not None:
        tables = _sample_cell_tables(
            sweep, seatings, cell["shard"], contexts, words, counts
        )
    return _tally_cell(divmod(cell["shard"], sweep.stripes), bigrams, counts, tables)


def _tally_cell(
    stripe_ids: tuple[int, int],
    pairs: Sequence[np.ndarray],
    counts: np.ndarray,
    tables: np.ndarray,
) -> pa.Table:
    """Sum a cell's customer and table counts by context, and its table counts by word."""
    contexts, words, _, singletons_by_context, singletons_by_word = pairs
    empty = np.zeros(0, np.int64)
    by_context = (
        _add_padded(singletons_by_context, arrays.sum_by_group(contexts, n))
        for n in (counts, tables)
    )
    by_word = _add_padded(singletons_by_word, arrays.sum_by_group(words, tables))
    partial_counts = [
        arrays.pack(*by_context, empty),
        arrays.pack(empty, empty, by_word),
    ]
    return pa.table({"stripe": list(stripe_ids), "tally": partial_counts})


def _add_padded(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Add two vectors, zero-padding the shorter one."""
    total = np.pad(one, (0, max(len(other) - len(one), 0)))
    total[: len(other)] += other
    return total


def _make_parent_reseater(sweep: _SweepState) -> Callable:
    """Build a function that incrementally sums a stripe's counts and resamples its parent tables."""
    auxiliary = restaurants.sample_auxiliary_variable(
        sweep.parent_tables,
        sweep.parent_discount,
        _PARENT_STRENGTH,
        sweep.rng("parent openness"),
    )

    def resample_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            stripe = batch["stripe"][0].as_py()
            for packed_counts in batch["tally"]:
                totals = list(
                    map(_add_padded, totals, arrays.unpack(packed_counts.as_py()))
                )
        customers, tables, parent_customers = (np.append(total, 0) for total in totals)
        rates = np.full(len(parent_customers), auxiliary / (sweep.known_words + 1))
        rng = sweep.rng("parent tables", stripe)
        parent_tables = restaurants.sample_table_counts(
            parent_customers, rates, sweep.parent_discount, rng
        )
        row = {
            "sweep": sweep.number + 1,
            "stripe": stripe,
            "seating": arrays.pack(customers, tables, parent_customers, parent_tables),
            "orders": parent_customers.sum(),
            "parent_tables": parent_tables.sum(),
            "evidence": restaurants.strength_log_likelihood(
                customers, tables, sweep.discount
            ),
        }
        yield pa.RecordBatch.from_pylist([row])

    return resample_stripe


def _predict_bigram_cell(
    sweeps: Sequence[_SweepState], messages: pa.Table, seatings: pa.Table
) -> pa.Table:
    """Return the log10 of each bigram's mean predictive probability over all sweeps but the first.

    Per-bigram table counts are not stored, so they are recomputed from the same seeds.
    """
    cell = messages["shard"][0].as_py()
    contexts, words, counts, inverse = _aggregate_cell_bigrams(messages)
    repeated = np.flatnonzero(counts > 1)
    tables = np.minimum(counts, 1)
    prob_sum = np.zeros(len(counts))
    for prev_sweep, sweep in pairwise(sweeps):
        tables[repeated] = _sample_cell_tables(
            prev_sweep,
            seatings,
            cell,
            contexts[repeated],
            words[repeated],
            counts[repeated],
        )
        prob_sum += _bigram_predictive(
            sweep, seatings, cell, contexts, words, counts, tables
        )
    return answer_packed(
        messages, log10=_log10_bits(prob_sum / (len(sweeps) - 1))[inverse]
    )


def _log10_bits(probs: np.ndarray) -> np.ndarray:
    """Return float32 log10 probabilities reinterpreted as uint32 so they can be packed."""
    return np.log10(probs).astype(np.float32).view(np.uint32)


class _Trigrams(NamedTuple):
    """A cell's distinct trigrams. ``pair`` and ``history`` index into ``pairs`` and ``histories``."""

    pairs: tuple[np.ndarray, ...]
    histories: tuple[np.ndarray, ...]
    pair: np.ndarray
    history: np.ndarray
    counts: np.ndarray
    asked: np.ndarray


def _aggregate_cell_trigrams(messages: pa.Table) -> _Trigrams:
    *bigrams, inverse = _aggregate_cell_bigrams(messages)
    bigram_idx, first_words, inverse = arrays.distinct_pairs(
        inverse, concat_message_column(messages, "earlier").to_numpy()
    )
    *histories, history_idx = arrays.distinct_pairs(bigrams[0][bigram_idx], first_words)
    counts = arrays.sum_by_group(
        inverse, concat_message_column(messages, "count").to_numpy()
    )
    return _Trigrams(
        tuple(bigrams), tuple(histories), bigram_idx, history_idx, counts, inverse
    )


def _predict_trigrams(
    ngrams: GroupedData, start: Callable, burn_in: int, samples: int
) -> DataFrame:
    """Fit a trigram model, release the burn-in scratch storage, and score each block's trigrams."""
    with ExitStack() as stack:
        sweeps, model_dfs = _sample_trigrams(
            ngrams,
            start,
            burn_in,
            samples,
            lambda rows: stack.enter_context(stored_briefly(rows)),
        )
    cogrouped = ngrams.cogroup(_group_by_cell(model_dfs))
    return cogrouped.applyInArrow(
        partial(_predict_trigram_cell, sweeps), _PREDICTIONS_SCHEMA
    )


def _sample_trigrams(
    ngrams: GroupedData,
    start: Callable,
    burn_in: int,
    samples: int,
    materialize_temp: Callable,
) -> tuple[list[_SweepState], list[DataFrame]]:
    """Return the post-burn-in sweep states and the stored DataFrames needed for prediction.

    Cells request history totals through the same protocol as blocks, so the cell ID is stored in
    the ``block`` column here.
    """
    with stored_briefly(
        ngrams.applyInArrow(_count_trigrams, _TRIGRAM_CELLS_SCHEMA)
    ) as cell_counts:
        counts_of_counts = _sum_columns(
            cell_counts, "once", "twice", "triples_once", "triples_twice"
        )
        sweep = start(
            restaurants.estimate_discount(*counts_of_counts[:2]),
            history_discount=restaurants.estimate_discount(*counts_of_counts[2:]),
        )
        initial_totals = _aggregate_histories(
            cell_counts.select("block", "histories"), sweep
        )
        cell_data = cell_counts.select("block", "pairs", "triples", "histories")
        filter_active = partial(_filter_active_histories, sweep.stripes)
        cells = materialize_temp(
            blocks.map_with_replies(
                cell_data, initial_totals, filter_active, cell_data.schema.toDDL()
            )
        )
    fixed_log_likelihood = _history_evidence(initial_totals)

    sweeps = []
    model_dfs = [initial_totals]
    by_cell = cells.groupBy("block")
    resampled = by_cell.applyInArrow(
        lambda cell: _reseat_trigrams(sweep, cell, None), _SAMPLES_SCHEMA
    )
    for sweep_number in range(burn_in + samples + 1):
        materialize = store if sweep_number > burn_in else materialize_temp
        cell_samples = materialize(resampled)
        sweep, seating = _finalize_sweep(
            sweep, cell_samples.select(inline("tallies")), materialize
        )
        cell_samples = cell_samples.select(
            "block", "drawn", lit(sweep_number).alias("sweep")
        )
        state = cells.join(cell_samples.hint("merge"), "block")
        totals = _aggregate_histories(state.drop("pairs"), sweep, materialize)
        log_likelihood = fixed_log_likelihood + _history_evidence(totals)
        rng = sweep.rng("history strength")
        sweep = replace(
            sweep, history_strength=restaurants.sample_strength(log_likelihood, rng)
        )
        seating = _replicate_to_cells([seating], sweep.stripes).withColumnRenamed(
            "shard", "block"
        )
        if sweep_number > burn_in:
            sweeps.append(sweep)
            model_dfs += [seating, totals, cell_samples]
        cogrouped = state.groupBy("block").cogroup(_group_by_cell([seating, totals]))
        resampled = cogrouped.applyInArrow(
            partial(_reseat_trigrams, sweep), _SAMPLES_SCHEMA
        )
    return sweeps, model_dfs


def _group_by_cell(dfs: Sequence[DataFrame]) -> GroupedData:
    """Union DataFrames with different schemas and group by cell.

    Use :func:`_filter_sweep_rows` to separate the row types again.
    """
    combined = reduce(
        lambda one, other: one.unionByName(other, allowMissingColumns=True), dfs
    )
    return combined.drop("evidence").groupBy("block")


def _filter_sweep_rows(rows: pa.Table, column: str, sweep: int) -> pa.Table:
    return rows.filter(
        pc.and_(pc.is_valid(rows[column]), pc.equal(rows["sweep"], sweep))
    )


def _count_trigrams(messages: pa.Table) -> pa.Table:
    """Pack a cell's repeated bigrams and trigrams, and its total and distinct counts per history."""
    bigrams, histories, bigram_idx, history_idx, counts, _ = _aggregate_cell_trigrams(
        messages
    )
    continuation_counts = arrays.sum_by_group(bigram_idx, counts > 0)
    is_repeated_trigram = counts > 1
    is_repeated_bigram = bigrams[2] > 1
    repeated_bigram_idx = arrays.lengths_to_offsets(is_repeated_bigram)[
        bigram_idx[is_repeated_trigram]
    ]
    by_history = (
        arrays.sum_by_group(history_idx, values) for values in (counts, counts > 0)
    )
    row = {
        "block": messages["shard"][0].as_py(),
        "pairs": _pack_bigrams(*bigrams),
        "triples": arrays.pack(
            repeated_bigram_idx,
            history_idx[is_repeated_trigram],
            counts[is_repeated_trigram],
            continuation_counts[is_repeated_bigram],
        ),
        "histories": arrays.pack(*histories, *by_history),
        "once": (continuation_counts == 1).sum(),
        "twice": (continuation_counts == 2).sum(),
        "triples_once": (counts == 1).sum(),
        "triples_twice": (counts == 2).sum(),
    }
    return pa.Table.from_pylist([row])


def _history_shards(
    n_stripes: int, cell: int, contexts: np.ndarray, first_words: np.ndarray
) -> np.ndarray:
    return cell - cell % n_stripes + (contexts + first_words) % n_stripes


def _aggregate_histories(
    cells: DataFrame, sweep: _SweepState, materialize: Callable = store
) -> DataFrame:
    """Return ``customers`` and ``tables`` for each cell's histories, summed across all cells."""

    def build_requests(cell: dict) -> tuple[np.ndarray, dict]:
        contexts, first_words, customers, tables = arrays.unpack(cell["histories"])
        if "drawn" in cell:
            history_idx = arrays.unpack(cell["triples"])[1]
            trigram_tables = arrays.unpack(cell["drawn"])[0]
            tables += arrays.sum_by_group(history_idx, trigram_tables - 1, len(tables))
        keys = {
            "context": contexts.astype(np.int32),
            "earlier": first_words.astype(np.int32),
        }
        shards = _history_shards(sweep.stripes, cell["block"], contexts, first_words)
        return shards, keys | {"customers": customers, "tables": tables}

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        contexts, first_words, *counts = (
            concat_message_column(messages, name).to_numpy()
            for name in ("context", "earlier", "customers", "tables")
        )
        inverse = arrays.distinct_pairs(contexts, first_words)[2]
        customers, tables = (arrays.sum_by_group(inverse, values) for values in counts)
        replies = answer_packed(
            messages, customers=customers[inverse], tables=tables[inverse]
        )
        # Histories with no repeated trigram are sent only once, so get their likelihood on that pass.
        mask = (customers == tables) | (sweep.number >= 0)
        log_likelihood = restaurants.strength_log_likelihood(
            customers[mask], tables[mask], sweep.history_discount
        )
        return replies.append_column(
            "evidence", pa.array([log_likelihood] + [None] * (len(replies) - 1))
        )

    counts_schema = "customers binary, tables binary"
    requests = blocks.ask(
        cells, build_requests, f"context binary, earlier binary, {counts_schema}"
    )
    reply_schema = f"{blocks.ADDRESS_SCHEMA}, {counts_schema}, evidence array<double>"
    totals = materialize(
        requests.groupBy("shard").applyInArrow(aggregate_shard, reply_schema)
    )
    return totals.withColumn("sweep", lit(sweep.number))


def _history_evidence(totals: DataFrame) -> np.ndarray:
    by_shard = totals.select("shard", "evidence").dropna().toArrow().sort_by("shard")
    return np.sum(by_shard["evidence"].to_pylist(), axis=0)


def _filter_active_histories(n_stripes: int, cell: dict, replies: pa.Table) -> pa.Table:
    """Keep histories with a repeated trigram in any cell, as only their table counts can change."""
    histories = arrays.unpack(cell["histories"])
    shards = _history_shards(n_stripes, cell["block"], *histories[:2])
    is_active = gather_reply_column(replies, "customers", shards) > gather_reply_column(
        replies, "tables", shards
    )
    bigram_idx, history_idx, *counts = arrays.unpack(cell["triples"])
    filtered = {
        "triples": arrays.pack(
            bigram_idx, arrays.lengths_to_offsets(is_active)[history_idx], *counts
        ),
        "histories": arrays.pack(*(values[is_active] for values in histories)),
    }
    return pa.Table.from_pylist([cell | filtered])


def _reseat_trigrams(
    sweep: _SweepState, cells: pa.Table, model_rows: pa.Table | None
) -> pa.Table:
    """Resample table counts for a cell's repeated trigrams and propagate them to its bigrams."""
    if not len(cells):
        return pa.table({})
    row = first_row(cells)
    cell = row["block"]
    bigrams = arrays.unpack(row["pairs"])
    stripe_ids, (contexts, words) = divmod(cell, sweep.stripes), bigrams[:2]
    bigram_idx, history_idx, counts, customers = arrays.unpack(row["triples"])
    trigram_tables = np.ones_like(counts)
    bigram_tables = np.ones_like(customers)
    if model_rows is not None:
        seatings, totals = (
            _filter_sweep_rows(model_rows, name, sweep.number)
            for name in ("seating", "tables")
        )
        shards = _history_shards(
            sweep.stripes, cell, *arrays.unpack(row["histories"])[:2]
        )
        rng = sweep.rng("triples", cell)
        discount = sweep.history_discount
        history_tables = gather_reply_column(totals, "tables", shards)
        auxiliary = restaurants.sample_auxiliary_variable(
            history_tables, discount, sweep.history_strength, rng
        )
        # As with the parent, sample each bigram's probability around its predictive mean.
        prev_counts = arrays.unpack(row["drawn"])[1:]
        expected = _bigram_predictive(
            sweep, seatings, cell, contexts, words, *prev_counts
        )
        concentration = (
            sweep.strength
            + _get_seating(seatings, sweep, stripe_ids[0]).customers[contexts]
        )
        bigram_probs = rng.beta(
            expected * concentration, (1 - expected) * concentration
        )
        trigram_tables = restaurants.sample_table_counts(
            counts, auxiliary[history_idx] * bigram_probs[bigram_idx], discount, rng
        )
        customers += arrays.sum_by_group(bigram_idx, trigram_tables - 1, len(customers))
        bigram_tables = _sample_cell_tables(
            sweep, seatings, cell, contexts, words, customers
        )
    partial_counts = _tally_cell(
        stripe_ids, bigrams, customers, bigram_tables
    ).to_pylist()
    packed = arrays.pack(trigram_tables, customers, bigram_tables)
    return pa.table({"block": [cell], "drawn": [packed], "tallies": [partial_counts]})


def _predict_trigram_cell(
    sweeps: Sequence[_SweepState], messages: pa.Table, model_rows: pa.Table
) -> pa.Table:
    """Return the log10 of each trigram's mean predictive probability over the sweeps."""
    if not len(messages):
        return pa.table({})
    cell = messages["shard"][0].as_py()
    bigrams, histories, bigram_idx, history_idx, counts, inverse = (
        _aggregate_cell_trigrams(messages)
    )
    shards = _history_shards(sweeps[0].stripes, cell, *histories)
    initial_totals = _filter_sweep_rows(model_rows, "tables", -1)
    history_customers, history_tables = (
        gather_reply_column(initial_totals, name, shards)
        for name in ("customers", "tables")
    )
    history_tables = history_tables.astype(history_customers.dtype, copy=False)
    is_active = history_customers > history_tables
    is_repeated_bigram = bigrams[2] > 1
    is_repeated_trigram = counts > 1
    trigram_tables, customers, bigram_tables = (
        np.minimum(values, 1) for values in (counts, bigrams[2], bigrams[2])
    )
    prob_sum = np.zeros(len(counts))
    for sweep in sweeps:
        seatings, totals, cell_sample = (
            _filter_sweep_rows(model_rows, name, sweep.number)
            for name in ("seating", "tables", "drawn")
        )
        (
            trigram_tables[is_repeated_trigram],
            customers[is_repeated_bigram],
            bigram_tables[is_repeated_bigram],
        ) = arrays.unpack(cell_sample["drawn"][0].as_py())
        history_tables[is_active] = gather_reply_column(
            totals, "tables", shards[is_active]
        )
        prob_sum += restaurants.predictive_probability(
            counts,
            trigram_tables,
            history_customers[history_idx],
            history_tables[history_idx],
            sweep.history_discount,
            sweep.history_strength,
            _bigram_predictive(
                sweep, seatings, cell, *bigrams[:2], customers, bigram_tables
            )[bigram_idx],
        )
    return answer_packed(messages, log10=_log10_bits(prob_sum / len(sweeps))[inverse])


def _score_block(
    n_stripes: int, order: int, block: dict, replies: pa.Table
) -> pa.Table:
    ngrams = _extract_ngrams(block, n_stripes, order)
    ngram_log_probs = (
        gather_reply_column(replies, "log10", ngrams.cells)
        .astype(np.uint32)
        .view(np.float32)
    )
    token_log_probs = ngram_log_probs[ngrams.of_token].astype(np.float64)
    return pa.table(
        {
            "doc_id": block["carried"].field("doc_id"),
            "learned": block["carried"].field("learned"),
            "n_tokens": ngrams.lengths,
            "n_known": block["n_known"],
            "base_score": block["base_score"],
            "score": np.add.reduceat(
                token_log_probs, arrays.lengths_to_offsets(ngrams.lengths)[:-1]
            ),
        }
    )
