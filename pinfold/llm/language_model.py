"""Text scoring with a hidden Markov language model trained on the corpus using Baum-Welch.

Each text is ASCII-lowercased, split into words and terminated with an end token. The hidden states emit *symbols*:
each frequent token has a dedicated symbol, and all others are hashed to shared symbols by their first and last
bytes. A shared symbol then emits a token in proportion to its smoothed count, reserving mass for one unknown token::

    P(token | state) = P(symbol | state) * (count + 0.1) / (symbol's count + 0.1 * (symbol's tokens + 1))

The model sent to tasks therefore has a fixed size, while the full vocabulary stays in a table that grows with the
corpus. Tasks hold the counts of the most frequent tokens, and the rest are looked up with a join.
:mod:`pinfold.llm.untied_model` uses no shared symbols, at the cost of a join in every pass.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import sizes_to_offsets, combine, to_list_array, segment_sum
from pinfold.llm.hmm import CHUNK_LENGTH, ExpectedCounts, HiddenMarkovModel
from pinfold.llm.tasks import (
    Columns,
    map_chunks,
    map_partitions,
    store,
    make_text_udf,
    select_texts,
)
from pinfold.llm.words import LOW_BYTE_MASKS, Words
from pinfold.scale.joins import skew_safe_join

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
SMOOTHING = 0.1
N_SHARED_SYMBOLS = 2048
# Minimum count for a token to get a dedicated symbol.
OWN_SYMBOL_MIN_COUNT = 20
# Average emission pseudocount per state and symbol, distributed in proportion to corpus frequency.
PRIOR_EMISSIONS = 2.0
COUNTS_PER_ROW = 1024


class Tokens(NamedTuple):
    """Dictionary-encoded texts: ``codes`` index into ``distinct``, whose last entry is the end token."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.split(pc.ascii_lower(texts))
        encoded = words.strings().dictionary_encode()
        codes = np.insert(
            encoded.indices.to_numpy().astype(np.intp),
            words.bounds[1:],
            len(encoded.dictionary),
        )
        return cls(
            pa.concat_arrays(
                [encoded.dictionary, pa.array([END_TOKEN], pa.large_string())]
            ),
            codes,
            words.counts + 1,
        )


def _shared_symbols(tokens: pa.Array) -> np.ndarray:
    """Hash each token to a shared symbol using its first byte and last two bytes."""
    words = Words.split(tokens)
    octets = words.octets()
    suffix_lengths = np.minimum(words.ends - words.starts, 2)
    symbols = np.zeros(len(tokens), np.int64)
    hashes = combine(
        octets[words.starts] & LOW_BYTE_MASKS[1],
        octets[words.ends - suffix_lengths] & LOW_BYTE_MASKS[suffix_lengths],
    )
    symbols[words.counts > 0] = hashes % N_SHARED_SYMBOLS
    return symbols


def _token_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, vocabulary.cast(tokens.type)).fill_null(-1).to_numpy()


def tokens_to_symbols(tokens: pa.Array, own_symbols: pa.Array) -> np.ndarray:
    """Map tokens to symbol ids. Shared symbols come first, followed by one id for each token in ``own_symbols``."""
    indices = _token_indices(tokens, own_symbols)
    return np.where(indices < 0, _shared_symbols(tokens), N_SHARED_SYMBOLS + indices)


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    tokens = Tokens.of(chunk["text"])
    return {"token": tokens.distinct, "n": np.bincount(tokens.codes)}


def replace_invalid_utf8(documents: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in the ``text`` column with U+FFFD."""
    return documents.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _compute_expected_counts(
    chunks: Iterator[pa.RecordBatch],
    hmm: HiddenMarkovModel,
    own_symbols: pa.Array,
    piece_tokens: int,
) -> Iterator[Columns]:
    """Compute a partition's expected counts (the E-step) as a flat vector split across rows."""
    total = None
    for chunk in chunks:
        tokens = Tokens.of(chunk["text"])
        symbols = tokens_to_symbols(tokens.distinct, own_symbols)[tokens.codes]
        counts = hmm.expected_counts(symbols, tokens.lengths, piece_tokens)
        flat_counts = np.concatenate([array.ravel() for array in counts])
        total = flat_counts if total is None else total + flat_counts
    if total is not None:
        offsets = np.arange(0, len(total), COUNTS_PER_ROW)
        yield {
            "offset": offsets,
            "counts": to_list_array(total, np.diff(offsets, append=len(total))),
        }


def _aggregate_counts(
    partial_counts: DataFrame, template: ExpectedCounts
) -> ExpectedCounts:
    """Sum per-partition counts in Spark, so the collected result scales with the model rather than the corpus."""
    sums = (
        partial_counts.selectExpr("offset", "posexplode(counts) AS (place, n)")
        .groupBy(F.expr("offset + place AS cell"))
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    offsets = sizes_to_offsets([array.size for array in template])
    flat_counts = np.bincount(
        sums["cell"].to_numpy(), sums["n"].to_numpy(), offsets[-1]
    )
    return ExpectedCounts(
        *(
            values.reshape(array.shape)
            for values, array in zip(np.split(flat_counts, offsets[1:-1]), template)
        )
    )


@dataclass(frozen=True)
class TaskModel:
    """The model parameters sent to Spark tasks. ``symbol_totals`` are the denominators of P(token | symbol)."""

    hmm: HiddenMarkovModel
    own_symbols: pa.Array
    symbol_totals: np.ndarray
    common_tokens: pa.Array
    common_counts: np.ndarray

    def partial_scores(self, chunk: pa.RecordBatch) -> Columns:
        """Compute all score terms except the counts of ``rare`` tokens, which need a vocabulary join."""
        tokens = Tokens.of(chunk["text"])
        symbols = tokens_to_symbols(tokens.distinct, self.own_symbols)[tokens.codes]
        indices = _token_indices(tokens.distinct, self.common_tokens)[tokens.codes]
        offsets = sizes_to_offsets(tokens.lengths)
        is_rare = indices < 0
        log_counts = np.append(np.log10(self.common_counts + SMOOTHING), 0)
        log_totals = segment_sum(np.log10(self.symbol_totals)[symbols], offsets)
        return {
            "doc_id": chunk["doc_id"],
            "n_tokens": tokens.lengths,
            "common_logs": segment_sum(log_counts[indices], offsets),
            "path_log": self.hmm.log10_likelihoods(symbols, tokens.lengths)
            - log_totals,
            "rare": to_list_array(
                tokens.distinct.take(tokens.codes[is_rare]),
                segment_sum(is_rare, offsets),
            ),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``vocabulary`` holds each training ``token`` and its count ``n``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    task_model: TaskModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Compute each text's log10 probability under the HMM (``score``) and a unigram baseline (``base_score``).

        Also returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``. A null
        or empty text contains only the end token. Scaling prevents underflow at any text length. Duplicate rows
        and null ids are scored normally, other columns are ignored, and empty input returns no rows.
        """
        schema = "doc_id long, n_tokens long, common_logs double, path_log double, rare array<string>"
        partial_scores = map_chunks(
            replace_invalid_utf8(select_texts(documents)),
            self.task_model.partial_scores,
            schema,
        )
        indexed_scores = store(
            partial_scores.withColumns(
                {"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")}
            )
        )
        rare_token_stats = (
            skew_safe_join(
                indexed_scores.select("row", F.explode("rare").alias("token")),
                self.vocabulary,
                "token",
                "inner",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("n_found"),
                F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_logs"),
            )
        )
        n_unknown = F.col("n_rare") - F.zeroifnull("n_found")
        log_count_sum = (
            F.col("common_logs")
            + F.zeroifnull("rare_logs")
            + n_unknown * float(np.log10(SMOOTHING))
        )
        log_total = float(
            np.log10(self.train_tokens + SMOOTHING * (self.distinct_tokens + 1))
        )
        return indexed_scores.join(rare_token_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (log_count_sum - F.col("n_tokens") * log_total).alias("base_score"),
            (log_count_sum + F.col("path_log")).alias("score"),
        )


def _most_frequent_tokens(vocabulary: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to ``max_tokens`` of the most frequent tokens, in descending order of count.

    A sort with a limit would send that many rows from every partition to a single task. Instead, a histogram of
    at most a few hundred rows determines the count threshold to filter on.
    """
    bucket = F.floor(8 * F.log2("n"))
    histogram = sorted(vocabulary.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            value
            for (value, _), total in zip(histogram, running_totals)
            if total > max_tokens
        ),
        -1,
    )
    return (
        vocabulary.where(bucket > cutoff)
        .toArrow()
        .sort_by([("n", "descending"), ("token", "ascending")])
    )


def _symbol_statistics(
    vocabulary: DataFrame, own_symbols: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence count and the number of distinct tokens for each symbol."""
    symbol = make_text_udf(
        lambda tokens: {"symbol": tokens_to_symbols(tokens, own_symbols)}, "symbol long"
    )("token").symbol
    table = (
        vocabulary.select(symbol.alias("symbol"), "n")
        .groupBy("symbol")
        .agg(F.sum("n"), F.count("*"))
        .toArrow()
    )
    symbols, *sums = (column.to_numpy() for column in table.columns)
    statistics = np.zeros((2, N_SHARED_SYMBOLS + len(own_symbols)), np.int64)
    statistics[:, symbols] = sums
    return statistics[0], statistics[1]


def initialize_hmm(
    frequencies: np.ndarray, states: int, seed: int
) -> HiddenMarkovModel:
    """Initialize with random emissions and strong self-transitions so states quickly separate by language and topic."""
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(len(frequencies), states)
    )
    transitions = np.ones((states, states)) + 10 * states * np.eye(states)
    return HiddenMarkovModel.from_counts(
        ExpectedCounts(
            np.ones(states), transitions, frequencies[:, None] * emission_noise
        )
    )


def train_language_model(
    documents: DataFrame,
    states: int = 8,
    iterations: int = 4,
    own_symbols: int = 8192,
    common_tokens: int = 1 << 18,
    piece_tokens: int = CHUNK_LENGTH,
    seed: int = 0,
) -> LanguageModel:
    """Train a language model on all tokens of all documents, with one pass over the data per iteration.

    At most ``own_symbols`` tokens get a dedicated symbol. Tasks receive the counts of at most ``common_tokens``
    tokens of up to 64 bytes, and long texts are processed in chunks of ``piece_tokens`` that are merged exactly;
    both settings affect only performance. Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and duplicate
    rows are counted each time. Empty input produces a model that treats every token as unknown.
    """
    texts = replace_invalid_utf8(documents.select("text"))
    partial_counts = map_chunks(texts, _count_tokens, "token string, n long")
    vocabulary = store(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))
    top_tokens = _most_frequent_tokens(
        vocabulary.where("octet_length(token) <= 64"), max(common_tokens, own_symbols)
    )
    tokens = pa.array(top_tokens["token"].to_pylist(), pa.large_string())
    counts = top_tokens["n"].to_numpy()
    dedicated_tokens = tokens.take(
        np.flatnonzero(counts[:own_symbols] >= OWN_SYMBOL_MIN_COUNT)
    )

    occurrences, n_distinct = _symbol_statistics(vocabulary, dedicated_tokens)
    totals = occurrences + SMOOTHING * (
        n_distinct + (np.arange(len(n_distinct)) < N_SHARED_SYMBOLS)
    )
    frequencies = totals / totals.sum()
    prior_emissions = np.outer(
        frequencies, np.full(states, PRIOR_EMISSIONS * len(totals))
    )
    prior = ExpectedCounts(np.ones(states), np.ones((states, states)), prior_emissions)
    hmm = initialize_hmm(frequencies, states, seed)
    for _ in range(iterations):
        e_step = partial(
            _compute_expected_counts,
            hmm=hmm,
            own_symbols=dedicated_tokens,
            piece_tokens=piece_tokens,
        )
        expected_counts = _aggregate_counts(
            map_partitions(texts, e_step, "offset long, counts array<double>"), prior
        )
        hmm = HiddenMarkovModel.from_counts(
            ExpectedCounts(*map(np.add, expected_counts, prior))
        )
    task_model = TaskModel(
        hmm, dedicated_tokens, totals, tokens[:common_tokens], counts[:common_tokens]
    )
    return LanguageModel(
        vocabulary, int(occurrences.sum()), int(n_distinct.sum()), task_model
    )
