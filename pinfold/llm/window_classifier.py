"""A text classifier that runs a recurrent network over overlapping windows of a text, with gradient computation.

Each word is represented by two learned vectors: a word embedding, and a character encoding computed as the tanh of
the sum of its n-gram embeddings (Wieting, Bansal, Gimpel and Livescu, 2016). Words and n-grams are hashed into a
shared embedding table, so there are no out-of-vocabulary tokens.

Labels are per text, not per window. Window scores are pooled into a text logit with a p-norm: several suspicious
windows score higher than a single one, while benign windows contribute almost nothing however many there are.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from pinfold.llm import gru
from pinfold.llm.arrays import (
    GAMMA,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    batch_slices,
    segment_sum,
)
from pinfold.llm.words import ALPHANUMERIC, LOW_BYTE_MASKS, Words

WINDOW_WORDS = 32
STRIDE_WORDS = 24
WINDOWS_AT_ONCE = 512
# Order of the p-norm that pools window scores. Higher values reduce the contribution of additional suspicious windows.
POOLING_NORM = 4
# Initial logit of a text with a pooled score of zero. Kept moderate so training keeps lowering benign window scores.
INITIAL_BIAS = -1.5

# Character n-gram sizes in bytes. Words are padded with a space on each side to mark their boundaries.
NGRAM_SIZES = (3, 4, 5, 6)
TABLE_BITS = 17
EMBEDDING_DIM = 4
HIDDEN_DIM = 8
ATTENTION_KEYS = 4


class ParsedTexts(NamedTuple):
    """Tokenized texts: ``counts`` holds the word count per text and ``spellings`` the vocabulary ID of each word.

    Each vocabulary entry has one embedding table index in ``word_rows`` and, for each n-gram size, ``n_grams``
    indices in ``gram_rows``.
    """

    counts: np.ndarray
    spellings: np.ndarray
    word_rows: np.ndarray
    gram_rows: list[np.ndarray]
    n_grams: list[np.ndarray]


class Windows(NamedTuple):
    """Windows ordered by text and position. ``words`` is (step, window); short texts are padded with their last word."""

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


def _hash_to_table_rows(values: np.ndarray) -> np.ndarray:
    return (values * GAMMA >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def parse(texts: pa.Array) -> ParsedTexts:
    """Lowercase the texts, tokenize on non-alphanumeric characters, and hash the words and n-grams."""
    words = Words.split(pc.utf8_lower(texts), ALPHANUMERIC)
    vocab_ids, hashes = pd.factorize(words.fingerprints())
    word_indices = np.empty(len(hashes), np.int64)
    word_indices[vocab_ids] = np.arange(len(words))
    sizes = (words.ends - words.starts)[word_indices]
    starts = sizes_to_offsets(sizes + 1)
    padded = np.full(starts[-1] + 9, ord(" "), np.uint8)
    padded[concat_ranges(starts[:-1] + 1, sizes)] = np.frombuffer(words.data, np.uint8)[
        concat_ranges(words.starts[word_indices], sizes)
    ]
    octets = np.ndarray(starts[-1] + 1, "<u8", padded, strides=1).copy()
    ngram_counts = [np.maximum(sizes + 3 - size, 0) for size in NGRAM_SIZES]
    ngrams = (
        octets[concat_ranges(starts[:-1], counts)] & LOW_BYTE_MASKS[size]
        for size, counts in zip(NGRAM_SIZES, ngram_counts)
    )
    return ParsedTexts(
        words.counts,
        vocab_ids,
        _hash_to_table_rows(hashes),
        list(map(_hash_to_table_rows, ngrams)),
        ngram_counts,
    )


def build_windows(parsed: ParsedTexts) -> Windows:
    """Build overlapping windows that cover every word. The last window is aligned to the end of its text."""
    max_starts = np.maximum(parsed.counts - WINDOW_WORDS, 0)
    counts = -(-max_starts // STRIDE_WORDS) + (parsed.counts > 0)
    text_ids = segment_ids(counts)
    starts = np.minimum(concat_ranges(0, counts) * STRIDE_WORDS, max_starts[text_ids])
    lengths = np.minimum(parsed.counts, WINDOW_WORDS)[text_ids]
    steps = np.minimum(np.arange(WINDOW_WORDS)[:, None], lengths - 1)
    return Windows(
        counts,
        starts,
        lengths,
        sizes_to_offsets(parsed.counts)[text_ids] + starts + steps,
    )


def initialize_weights(seed: int) -> gru.Weights:
    """Return random network weights and a zero-initialized embedding table."""
    network = gru.initial_weights(
        2 * EMBEDDING_DIM, HIDDEN_DIM, ATTENTION_KEYS, np.random.default_rng(seed)
    )
    return network | {
        "offset": np.float32([INITIAL_BIAS]),
        "table": np.zeros((1 << TABLE_BITS, EMBEDDING_DIM), np.float32),
    }


def _encode(table: np.ndarray, parsed: ParsedTexts) -> np.ndarray:
    """Return each vocabulary entry's input vector: its word embedding concatenated with its character encoding."""
    ngram_sums = np.zeros((len(parsed.word_rows), EMBEDDING_DIM), table.dtype)
    for rows, counts in zip(parsed.gram_rows, parsed.n_grams):
        ngram_sums[counts > 0] += np.add.reduceat(
            table.take(rows, axis=0), sizes_to_offsets(counts)[:-1][counts > 0]
        )
    return np.concatenate(
        [table.take(parsed.word_rows, axis=0), np.tanh(ngram_sums)], axis=1
    )


def _pool(logits: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the p-norm of each text's softplus window scores, and its derivative with respect to each logit."""
    scores = np.logaddexp(logits, 0)
    norms = segment_sum(scores**POOLING_NORM, sizes_to_offsets(counts)) ** (
        1 / POOLING_NORM
    )
    normalized_scores = scores / np.maximum(
        np.repeat(norms, counts), scores + np.finfo(float).tiny
    )
    return norms, normalized_scores ** (POOLING_NORM - 1) * gru.sigmoid(logits)


def _blocks(start: int, stop: int) -> list[slice]:
    return [
        slice(offset, min(offset + WINDOWS_AT_ONCE, stop))
        for offset in range(start, stop, WINDOWS_AT_ONCE)
    ]


class ForwardPass:
    """A forward pass over a batch of texts with the given weights."""

    def __init__(self, texts: pa.Array, weights: gru.Weights):
        self.weights, self.parsed = weights, parse(texts)
        self.windows, self.vectors = build_windows(self.parsed), _encode(
            weights["table"], self.parsed
        )
        self.window_logits = np.empty(len(self.windows.starts))

    def _forward(self, block: slice) -> gru.ForwardCache:
        inputs = self.vectors.take(
            self.parsed.spellings[self.windows.words[:, block]], axis=0
        ).swapaxes(1, 2)
        self.window_logits[block], cache = gru.forward(
            self.weights, inputs.copy(), self.windows.lengths[block]
        )
        return cache

    def classify(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logit and the word offset of its earliest top-scoring window (-1 if it has no words)."""
        counts = self.windows.counts
        starts = self.windows.starts
        for block in _blocks(0, len(starts)):
            self._forward(block)
        # Round before ranking, since floating-point error can differ between identical windows in different blocks.
        ranked_starts = np.append(
            starts[np.lexsort([-self.window_logits.round(3), segment_ids(counts)])], -1
        )
        best_starts = np.where(
            counts > 0, ranked_starts[sizes_to_offsets(counts)[:-1]], -1
        )
        return (
            _pool(self.window_logits, counts)[0] + self.weights["offset"],
            best_starts,
        )

    def gradients(self, labels: np.ndarray) -> gru.Weights:
        """Backpropagate the summed cross-entropy through all windows and return the gradients and the table's ``noise``.

        Only one block's forward cache is kept at a time, so all but the last block of a long text are recomputed.
        """
        total_grads = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        bounds = sizes_to_offsets(self.windows.counts)
        d_inputs = np.zeros(
            (2 * EMBEDDING_DIM, *self.windows.words.shape), self.vectors.dtype
        )
        d_logits = np.empty(bounds[-1], self.vectors.dtype)
        for batch in batch_slices(self.windows.counts, WINDOWS_AT_ONCE // 2):
            start = bounds[batch.start]
            stop = bounds[batch.stop]
            counts = self.windows.counts[batch]
            for block in _blocks(start, stop):
                cache = self._forward(block)
            norms, pool_grads = _pool(self.window_logits[start:stop], counts)
            errors = (gru.sigmoid(norms + self.weights["offset"]) - labels[batch]) * (
                counts > 0
            )
            total_grads["offset"] += errors.sum()
            d_logits[start:stop] = pool_grads * np.repeat(errors, counts)
            for block in reversed(_blocks(start, stop)):
                block_grads, d_vectors = gru.backward(
                    self.weights, cache or self._forward(block), d_logits[block]
                )
                d_inputs[:, :, block], cache = d_vectors.swapaxes(0, 1), None
                for name, gradient in block_grads.items():
                    total_grads[name] += gradient
        return total_grads | self._table_gradients(d_inputs)

    def _table_gradients(self, d_inputs: np.ndarray) -> gru.Weights:
        """Return each embedding row's gradient and ``noise``, the sum of squared contributions per (text, word) pair."""
        parsed = self.parsed
        pair_ids, pair_keys = pd.factorize(
            segment_ids(parsed.counts) << 32 | parsed.spellings
        )
        vocab_ids = pair_keys & 0xFFFFFFFF
        window_pair_ids = pair_ids[self.windows.words].ravel()
        d_pairs = np.array(
            [
                np.bincount(window_pair_ids, feature.ravel(), len(pair_keys))
                for feature in d_inputs
            ],
            np.float64,
        )
        d_pairs[EMBEDDING_DIM:] *= 1 - self.vectors[vocab_ids, EMBEDDING_DIM:].T ** 2
        d_pairs = d_pairs.reshape(2, EMBEDDING_DIM, len(pair_keys))

        def sum_by_table_row(values: np.ndarray) -> np.ndarray:
            word_sums, ngram_sums = (
                np.bincount(vocab_ids, component, len(self.vectors))
                for component in values
            )
            rows = [parsed.word_rows, *parsed.gram_rows]
            contributions = [
                word_sums,
                *(np.repeat(ngram_sums, counts) for counts in parsed.n_grams),
            ]
            return sum(
                np.bincount(*args, 1 << TABLE_BITS) for args in zip(rows, contributions)
            ).astype(self.vectors.dtype)

        d_table = np.column_stack(
            [sum_by_table_row(d_pairs[:, feature]) for feature in range(EMBEDDING_DIM)]
        )
        return {"table": d_table, "noise": sum_by_table_row((d_pairs**2).sum(axis=1))}
