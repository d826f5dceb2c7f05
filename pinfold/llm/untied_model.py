"""A hidden Markov language model in which every token, however rare, has its own emission parameters.

These grow with the vocabulary, so they are kept in a DataFrame. The texts are materialized once as dictionary-encoded
*blocks*, each with its own token list. Every pass joins those lists with the vocabulary, so that a task holds the
emissions of only one block, and sums the expected counts by token. A state emits a token with probability::

    (expected count + PRIOR_TOKENS * the token's smoothed frequency) / (state's count + PRIOR_TOKENS)

This is slower than :mod:`pinfold.llm.language_model`, with which it shares its tokenization and output columns.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinfold.llm.arrays import sizes_to_offsets, to_list_array, segment_sum
from pinfold.llm.hmm import HiddenMarkovModel
from pinfold.llm.language_model import (
    END_TOKEN,
    SMOOTHING,
    Tokens,
    initialize_hmm,
    replace_invalid_utf8,
)
from pinfold.llm.tasks import Columns, map_chunks, map_slices, store, select_texts
from pinfold.scale.joins import repartition_for_parallelism, skew_safe_join

# Total emission pseudocount per state, distributed in proportion to the corpus token frequencies.
PRIOR_TOKENS = 4096
EXPECTED_COUNTS_SCHEMA = (
    "block long, code int, counts array<double>, moves array<double>"
)
SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Blocks(NamedTuple):
    """Dictionary-encoded texts: one ``texts`` row per ``block``, one ``entries`` row per (``code``, ``token``) in it."""

    texts: DataFrame
    entries: DataFrame

    @classmethod
    def of(cls, documents: DataFrame) -> "Blocks":
        def encode(chunk: pa.RecordBatch) -> Columns:
            tokens = Tokens.of(chunk["text"])
            columns = {
                "doc_ids": chunk["doc_id"],
                **tokens._asdict(),
                "n": np.bincount(tokens.codes),
            }
            return {
                name: to_list_array(values, [len(values)])
                for name, values in columns.items()
            }

        schema = "doc_ids array<long>, lengths array<long>, codes array<int>, distinct array<string>, n array<long>"
        encoded = map_chunks(
            replace_invalid_utf8(select_texts(documents)), encode, schema
        )
        blocks = store(encoded.withColumn("block", F.monotonically_increasing_id()))
        entries = blocks.selectExpr(
            "block", "posexplode(arrays_zip(`distinct`, n)) AS (code, it)"
        )
        return cls(
            blocks.drop("distinct", "n"),
            entries.selectExpr("block", "code", "it.distinct AS token", "it.n"),
        )

    def apply(
        self,
        func: Callable[[pa.RecordBatch], Columns],
        vocabulary: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, with the vocabulary entries for its tokens in the ``known`` column."""
        matched = skew_safe_join(
            self.entries.drop("n"),
            vocabulary.select("token", "n", "counts"),
            "token",
            "inner",
        )
        block_vocab = matched.groupBy("block").agg(
            F.collect_list(F.struct("code", "n", "counts")).alias("known")
        )
        return map_slices(
            repartition_for_parallelism(self.texts, "block").join(
                block_vocab, "block", "left"
            ),
            func,
            schema,
            n_rows=1,
        )


@dataclass(frozen=True)
class MarkovChain:
    """The model parameters whose size does not depend on the vocabulary."""

    initial: np.ndarray
    transitions: np.ndarray
    state_counts: np.ndarray
    train_tokens: int
    distinct_tokens: int

    def _open(
        self, block: pa.RecordBatch
    ) -> tuple[HiddenMarkovModel, np.ndarray, np.ndarray, np.ndarray]:
        """Return the HMM over a block's tokens, their training counts, and the block's codes and lengths."""
        codes, lengths = (
            block[name].flatten().to_numpy() for name in ("codes", "lengths")
        )
        known_codes, n, counts = block["known"].flatten().flatten()
        train_counts = np.zeros(codes.max() + 1)
        expected = np.zeros((codes.max() + 1, len(self.initial)))
        train_counts[known_codes], expected[known_codes] = (
            n,
            counts.flatten().to_numpy().reshape(-1, len(self.initial)),
        )
        emissions = (
            expected + PRIOR_TOKENS * self._frequencies(train_counts)[:, None]
        ) / (self.state_counts + PRIOR_TOKENS)
        return (
            HiddenMarkovModel(self.initial, self.transitions, emissions),
            train_counts,
            codes,
            lengths,
        )

    def _frequencies(self, counts: np.ndarray) -> np.ndarray:
        return (counts + SMOOTHING) / (
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )

    def expectation(self, block: pa.RecordBatch) -> Columns:
        """Run the E-step on a block and return the expected emission counts for each code.

        The row of the last code (the end token) also holds the initial-state and transition counts in ``moves``.
        """
        hmm, train_counts, codes, lengths = self._open(block)
        initial, transitions, emissions = hmm.expected_counts(codes, lengths)
        chain_counts = np.append(initial, transitions)
        distinct_codes = np.arange(len(train_counts))
        return {
            "block": np.full(len(train_counts), block["block"][0].as_py()),
            "code": distinct_codes,
            "counts": to_list_array(emissions.ravel(), np.full(*emissions.shape)),
            "moves": to_list_array(
                chain_counts, len(chain_counts) * (distinct_codes == distinct_codes[-1])
            ),
        }

    def scores(self, block: pa.RecordBatch) -> Columns:
        hmm, train_counts, codes, lengths = self._open(block)
        return {
            "doc_id": block["doc_ids"].flatten(),
            "n_tokens": lengths,
            "n_known": segment_sum(train_counts[codes] > 0, sizes_to_offsets(lengths)),
            "train_tokens": np.full(len(lengths), self.train_tokens),
            "base_score": segment_sum(
                np.log10(self._frequencies(train_counts))[codes],
                sizes_to_offsets(lengths),
            ),
            "score": hmm.log10_likelihoods(codes, lengths),
        }


@dataclass(frozen=True)
class UntiedLanguageModel:
    """A fitted model. ``vocabulary`` has each ``token``, its count ``n`` and its expected ``counts`` by state."""

    vocabulary: DataFrame
    chain: MarkovChain

    def score(self, documents: DataFrame) -> DataFrame:
        """Score documents. Columns and edge cases match :meth:`pinfold.llm.language_model.LanguageModel.score`."""
        return Blocks.of(documents).apply(
            self.chain.scores, self.vocabulary, SCORES_SCHEMA
        )


def _elementwise_sum(array_col: str, size: int) -> Column:
    return F.array(
        *(F.zeroifnull(F.sum(F.get(array_col, i))) for i in range(size))
    ).alias(array_col)


def _state_counts(vocabulary: DataFrame, states: int) -> np.ndarray:
    return np.array(vocabulary.agg(_elementwise_sum("counts", states)).first().counts)


def train_untied_model(
    documents: DataFrame, states: int = 8, iterations: int = 4, seed: int = 0
) -> UntiedLanguageModel:
    """Fit a model to all tokens of all documents using Baum-Welch, with no limit on the vocabulary size.

    Null texts are treated as empty, invalid UTF-8 bytes become U+FFFD, and duplicate rows are counted each time.
    Empty input produces a model for which every token is out of vocabulary.
    """
    blocks = Blocks.of(documents)
    random_weights = (
        F.exp(F.xxhash64("token", F.lit(seed), F.lit(state)) / 2**62)
        for state in range(states)
    )
    token_counts = blocks.entries.groupBy("token").agg(F.sum("n").alias("n"))
    vocabulary = store(
        token_counts.withColumn(
            "counts", F.array(*(F.col("n") * weight for weight in random_weights))
        )
    )
    corpus_stats = vocabulary.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
    chain = MarkovChain(
        *initialize_hmm(np.ones(1), states, seed)[:2],
        _state_counts(vocabulary, states),
        *corpus_stats
    )
    for _ in range(iterations if chain.train_tokens else 0):
        expected = blocks.apply(
            chain.expectation, vocabulary, EXPECTED_COUNTS_SCHEMA
        ).join(blocks.entries, ["block", "code"])
        expected = store(expected.drop("block", "code"))
        vocabulary = store(
            expected.groupBy("token").agg(
                F.sum("n").alias("n"), _elementwise_sum("counts", states)
            )
        )
        chain_counts = expected.where(F.col("token") == END_TOKEN).agg(
            _elementwise_sum("moves", states * (states + 1))
        )
        probs = np.reshape(chain_counts.first().moves, (-1, states)) + 1
        probs /= probs.sum(axis=1, keepdims=True)
        chain = replace(
            chain,
            initial=probs[0],
            transitions=probs[1:],
            state_counts=_state_counts(vocabulary, states),
        )
    return UntiedLanguageModel(vocabulary, chain)
