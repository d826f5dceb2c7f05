"""A discrete hidden Markov model using the scaled forward-backward algorithm (Rabiner, 1989), in NumPy.

Sequences are processed as a batch. They are sorted by length and packed in time-major order, so each step works on
one contiguous block of the sequences that are still active.

A long sequence would end up as a batch of one, so it is split into chunks that are batched too. Chunking is exact:
a chunk's *transfer matrix* holds the probability of its symbols between any two states, and chaining these matrices
gives the forward and backward messages at each chunk boundary.
"""

from typing import NamedTuple

import numpy as np

from pinfold.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges, segment_sum

CHUNK_LENGTH = 1024


class ExpectedCounts(NamedTuple):
    """Expected counts of initial states, transitions and (symbol, state) emissions. Additive across batches."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray


class Schedule(NamedTuple):
    """Packed layout: time-major element ``order``, offsets of the ``steps``, and sequence indices, longest first."""

    order: np.ndarray
    steps: list[int]
    longest_first: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, lengths: np.ndarray) -> "Schedule":
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
        order = starts[longest_first][concat_ranges(0, batch_sizes)] + segment_ids(
            batch_sizes
        )
        return cls(order, sizes_to_offsets(batch_sizes).tolist(), longest_first)


class SequenceChunks(NamedTuple):
    """Sequence chunks. ``entering`` holds each chunk's initial state distribution given all preceding symbols.

    ``unfinished`` indexes the chunks that have a successor. For each of these, ``ahead`` is proportional to the
    probability of the rest of its sequence, given the next state.
    """

    bounds: np.ndarray
    unfinished: np.ndarray
    entering: np.ndarray
    ahead: np.ndarray
    schedule: Schedule


class HiddenMarkovModel(NamedTuple):
    """Initial state probabilities, a row-stochastic transition matrix and a (symbol, state) emission matrix."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def from_counts(cls, counts: ExpectedCounts) -> "HiddenMarkovModel":
        """Normalize expected counts into probabilities (the Baum-Welch M-step)."""
        return cls(
            counts.initial / counts.initial.sum(),
            counts.transitions / counts.transitions.sum(axis=1, keepdims=True),
            counts.emissions / counts.emissions.sum(axis=0),
        )

    def _transfers(self, symbols: np.ndarray, schedule: Schedule) -> np.ndarray:
        """Compute each chunk's transfer matrix, proportional to P(symbols, next state | first state)."""
        n_states = len(self.initial)
        emission_probs = self.emissions.take(symbols[schedule.order], axis=0)
        matrices = np.tile(np.eye(n_states), (len(schedule.longest_first), 1, 1))
        for start, end in zip(schedule.steps, schedule.steps[1:]):
            active = matrices[: end - start]
            active *= (
                emission_probs[start:end]
                / active.reshape(len(active), -1).sum(axis=1, keepdims=True)
            )[:, None]
            active[:] = (active.reshape(-1, n_states) @ self.transitions).reshape(
                active.shape
            )
        return matrices[np.argsort(schedule.longest_first)]

    def _cut(
        self, symbols: np.ndarray, lengths: np.ndarray, chunk_length: int
    ) -> SequenceChunks:
        n_chunks = -(-lengths // chunk_length)
        sequence_ids = segment_ids(n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        sizes = (lengths[sequence_ids] + chunk_indices) // n_chunks[sequence_ids]
        offsets = sizes_to_offsets(sizes)
        non_final = np.flatnonzero(chunk_indices < n_chunks[sequence_ids] - 1)
        chained = np.flatnonzero(n_chunks[sequence_ids] > 1)
        transfers = dict(
            zip(
                chained.tolist(),
                self._transfers(symbols, Schedule.of(offsets[chained], sizes[chained])),
            )
        )
        priors = np.tile(self.initial, (len(sizes), 1))
        backward_msgs = np.ones_like(priors)
        for fwd_index, bwd_index in zip(non_final.tolist(), non_final[::-1].tolist()):
            forward = priors[fwd_index] @ transfers[fwd_index]
            backward = transfers[bwd_index + 1] @ backward_msgs[bwd_index + 1]
            priors[fwd_index + 1], backward_msgs[bwd_index] = (
                forward / forward.sum(),
                backward / backward.sum(),
            )
        return SequenceChunks(
            offsets,
            non_final,
            priors,
            backward_msgs[non_final],
            Schedule.of(offsets[:-1], sizes),
        )

    def _forward(
        self, emission_probs: np.ndarray, chunks: SequenceChunks
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's filtered state distribution and scaling factor, P(symbol | preceding symbols)."""
        beliefs = np.empty_like(emission_probs)
        scales = np.empty((len(emission_probs), 1))
        steps = chunks.schedule.steps
        predicted = chunks.entering[chunks.schedule.longest_first]
        ones = np.ones((len(self.initial), 1))
        for start, end in zip(steps, steps[1:]):
            belief = np.multiply(
                emission_probs[start:end],
                predicted[: end - start],
                out=beliefs[start:end],
            )
            belief /= np.dot(belief, ones, out=scales[start:end])
            predicted = np.dot(belief, self.transitions)
        return beliefs, scales

    def log10_likelihoods(
        self, symbols: np.ndarray, lengths: np.ndarray, chunk_length: int = CHUNK_LENGTH
    ):
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        chunks = self._cut(symbols, lengths, chunk_length)
        log_probs = np.empty(len(symbols))
        order = chunks.schedule.order
        log_probs[order] = np.log10(
            self._forward(self.emissions.take(symbols[order], axis=0), chunks)[1][:, 0]
        )
        return segment_sum(log_probs, sizes_to_offsets(lengths))

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, chunk_length: int = CHUNK_LENGTH
    ) -> ExpectedCounts:
        """Run the Baum-Welch E-step over one or more complete sequences."""
        chunks = self._cut(symbols, lengths, chunk_length)
        packed_indices = np.empty(len(symbols), np.intp)
        order, steps, _ = chunks.schedule
        symbols, packed_indices[order] = symbols[order], np.arange(len(order))
        emission_probs = self.emissions.take(symbols, axis=0)
        beliefs, scales = self._forward(emission_probs, chunks)
        emission_probs /= scales
        transition_sums = np.zeros_like(self.transitions)

        def step_backward(active: slice | np.ndarray, next_msgs: np.ndarray) -> None:
            """Multiply ``beliefs`` and ``emission_probs`` by beta in place, turning the beliefs into posteriors."""
            transition_sums[:] += beliefs[active].T @ next_msgs
            beta = next_msgs @ self.transitions.T
            beliefs[active] *= beta
            emission_probs[active] *= beta

        chunk_ends = packed_indices[chunks.bounds[chunks.unfinished + 1] - 1]
        step_backward(
            chunk_ends,
            chunks.ahead
            / (beliefs[chunk_ends] @ self.transitions * chunks.ahead).sum(
                axis=1, keepdims=True
            ),
        )
        for prev_start, start, end in reversed(list(zip(steps, steps[1:], steps[2:]))):
            step_backward(
                slice(prev_start, prev_start + end - start), emission_probs[start:end]
            )
        emissions = np.column_stack(
            [
                np.bincount(symbols, posterior, len(self.emissions))
                for posterior in beliefs.T
            ]
        )
        return ExpectedCounts(
            beliefs[packed_indices[sizes_to_offsets(lengths)[:-1]]].sum(axis=0),
            transition_sums * self.transitions,
            emissions,
        )
