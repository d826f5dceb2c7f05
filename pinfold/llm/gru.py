"""A bidirectional GRU (Cho et al., 2014) with attention pooling and backpropagation, in NumPy.

The network outputs one logit per window of word vectors. Arrays are laid out as (step, feature, window), and
the two directions are stacked, so that each step is a few operations on contiguous blocks.
"""

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]

INITIAL_OUTPUT_NORM = 3.0
INITIAL_UPDATE_BIAS = -2.0


class ForwardCache(NamedTuple):
    """Intermediate values from the forward pass, cached for the backward pass."""

    inputs: np.ndarray
    inside: np.ndarray
    states: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    outputs: np.ndarray
    keys: np.ndarray
    attention: np.ndarray
    votes: np.ndarray


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result += 1
    result *= 0.5
    return result


def initial_weights(
    n_inputs: int, n_hidden: int, n_keys: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate rows are the reset gate, the update gate and the candidate state, in that order.

    The update gate is biased towards recent inputs, and attention towards the steps with the highest logits, so that
    a single informative word in a long window affects the output from the first training step.
    """
    shapes = {
        "input": (2, 3 * n_hidden, n_inputs),
        "recurrent": (2, 3 * n_hidden, n_hidden),
        "key": (n_keys, 2 * n_hidden),
        "query": (n_keys,),
    }
    weights = {
        name: rng.normal(0, shape[-1] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights["query"] *= INITIAL_OUTPUT_NORM / np.linalg.norm(
        weights["query"] @ weights["key"]
    )
    gate_bias = np.tile(
        np.repeat([0, INITIAL_UPDATE_BIAS, 0], n_hidden)[:, None], (2, 1, 1)
    )
    weights |= {
        "output": weights["query"] @ weights["key"],
        "gate_bias": gate_bias,
        "bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, vectors: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ForwardCache]:
    """Return each window's logit and the forward cache. Padding beyond a window's length is masked out."""
    n_steps, _, n_windows = vectors.shape
    n_hidden = weights["recurrent"].shape[-1]
    inputs = np.stack([vectors, vectors[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, n_hidden, n_windows), vectors.dtype)
    valid_mask = np.arange(n_steps)[:, None] < lengths
    steps = []
    for step in range(n_steps):
        input_proj = weights["input"] @ inputs[step]
        input_proj += weights["gate_bias"]
        hidden_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(input_proj[:, : 2 * n_hidden] + hidden_proj[:, : 2 * n_hidden])
        candidate = np.tanh(
            input_proj[:, 2 * n_hidden :]
            + gates[:, :n_hidden] * hidden_proj[:, 2 * n_hidden :]
        )
        np.add(
            candidate,
            gates[:, n_hidden:] * (states[step] - candidate),
            out=states[step + 1],
        )
        states[step + 1, 1][:, ~valid_mask[~step]] = 0
        steps.append((gates, candidate, hidden_proj[:, 2 * n_hidden :]))
    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    scores = np.where(valid_mask, weights["query"] @ keys, -np.inf)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    step_logits = weights["output"] @ outputs
    logits = (attention * step_logits).sum(axis=0) + weights["bias"]
    return logits, ForwardCache(
        inputs, valid_mask, states, steps, outputs, keys, attention, step_logits
    )


def backward(
    weights: Weights, cache: ForwardCache, d_logits: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Compute the gradients of the weights and word vectors by backpropagation through time."""
    n_hidden = weights["recurrent"].shape[-1]
    d_step_logits = cache.attention * d_logits
    d_scores = d_step_logits * (
        cache.votes - (cache.attention * cache.votes).sum(axis=0)
    )
    d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - cache.keys**2)
    d_outputs = (
        weights["output"][:, None] * d_step_logits[:, None] + weights["key"].T @ d_keys
    )
    d_states = np.stack([d_outputs[:, :n_hidden], d_outputs[::-1, n_hidden:]], axis=1)

    d_input_proj = np.empty(
        (len(d_states), 2, 3 * n_hidden, len(d_logits)), d_states.dtype
    )
    d_hidden_proj = np.empty_like(d_input_proj)
    d_carry = 0
    for step, (gates, candidate, hidden_proj) in reversed(list(enumerate(cache.steps))):
        reset = gates[:, :n_hidden]
        update = gates[:, n_hidden:]
        d_state = d_states[step] + d_carry
        d_state[1][:, ~cache.inside[~step]] = 0
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_gates = np.concatenate(
            [d_candidate * hidden_proj, d_state * (cache.states[step] - candidate)],
            axis=1,
        )
        d_input_proj[step, :, : 2 * n_hidden] = d_hidden_proj[
            step, :, : 2 * n_hidden
        ] = (d_gates * gates * (1 - gates))
        d_input_proj[step, :, 2 * n_hidden :] = d_candidate
        d_hidden_proj[step, :, 2 * n_hidden :] = d_candidate * reset
        d_carry = (
            d_state * update + weights["recurrent"].swapaxes(1, 2) @ d_hidden_proj[step]
        )

    gradients = {
        "input": (d_input_proj @ cache.inputs.swapaxes(2, 3)).sum(axis=0),
        "recurrent": (d_hidden_proj @ cache.states[:-1].swapaxes(2, 3)).sum(axis=0),
        "gate_bias": d_input_proj.sum(axis=(0, 3))[..., None],
        "key": (d_keys @ cache.outputs.swapaxes(1, 2)).sum(axis=0),
        "query": np.einsum("skw,sw->k", cache.keys, d_scores),
        "output": np.einsum("sfw,sw->f", cache.outputs, d_step_logits),
        "bias": d_logits.sum(keepdims=True),
    }
    d_inputs = weights["input"].swapaxes(1, 2) @ d_input_proj
    return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
