"""A NumPy GRU language model over symbols, with a class-factored softmax.

Symbol ``s`` is member ``s % width`` of class ``s // width``, so each step evaluates the classes and one class's members
rather than the full vocabulary. Symbol 0 (EOS) ends a document and is the input that starts the next one from a zero
state. Arrays use a (features, batch) layout, which keeps elementwise operations contiguous in memory.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stockflow.llm.batches import lengths_to_offsets, sum_segments

EOS_SYMBOL = 0

_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 200
_SCORING_BATCH_SIZE = 8192
_MAX_GRADIENT_NORM = 1.0


class Network(NamedTuple):
    """GRU parameters. ``inputs`` holds each symbol's input to the update gate, reset gate and candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    class_weights: np.ndarray
    class_bias: np.ndarray
    member_weights: np.ndarray
    member_bias: np.ndarray

    def flat(self) -> np.ndarray:
        """Return a copy of all parameters as a flat vector."""
        return np.concatenate([param.ravel() for param in self])

    def viewing(self, flat_params: np.ndarray) -> Network:
        """Return a network of the same shape whose parameters are views of ``flat_params``."""
        chunks = np.split(flat_params, np.cumsum([param.size for param in self])[:-1])
        return Network(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def init_network(symbol_counts: np.ndarray, hidden: int) -> Network:
    """Initialise a network to predict the unigram distribution of ``symbol_counts``, which has one row per class."""
    rng = np.random.default_rng(0)
    num_classes, width = symbol_counts.shape
    class_counts = symbol_counts.sum(axis=1, keepdims=True)
    network = Network(
        rng.normal(0, 0.1, (symbol_counts.size, 3 * hidden)),
        rng.normal(0, 0.1, (3 * hidden, hidden)),
        np.zeros((num_classes, hidden)),
        np.log(class_counts / class_counts.sum()),
        np.zeros((num_classes, width, hidden)),
        np.log(symbol_counts / class_counts)[:, :, None],
    )
    return network.viewing(network.flat().astype(np.float32))


def symbols_for_full_batch(window: int) -> int:
    """Return the number of symbols needed for the maximum batch size. With fewer, ``train`` takes smaller steps."""
    return window * _MIN_UPDATES * _MAX_BATCH_SIZE


def train(network: Network, symbols: np.ndarray, window: int, lr: float) -> Network:
    """Run one epoch of Adam over concatenated documents, with backpropagation truncated to ``window`` steps.

    The stream is split into a batch of parallel sequences, each of which carries its hidden state across windows.
    """
    batch_size = int(
        np.clip(len(symbols) // (window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
    )
    # Pad the last sequence by wrapping around to the start of the stream, so that no symbol is dropped.
    stream = np.resize(symbols, batch_size * -(-len(symbols) // batch_size))
    inputs, targets = (
        values.reshape(batch_size, -1).T
        for values in (np.append(EOS_SYMBOL, stream[:-1]), stream)
    )
    flat_params = network.flat()
    network = network.viewing(flat_params)
    state = np.zeros((network.recurrent.shape[1], batch_size), flat_params.dtype)
    first_moment = np.zeros_like(flat_params)
    second_moment = np.zeros_like(flat_params)
    # Small batches give noisy gradients, so scale down the learning rate.
    lr *= (batch_size / _MAX_BATCH_SIZE) ** 0.25
    for step, start in enumerate(range(0, len(inputs), window), 1):
        timesteps = slice(start, start + window)
        grad, state = window_gradient(
            network, state, inputs[timesteps], targets[timesteps]
        )
        grad *= _MAX_GRADIENT_NORM / max(_MAX_GRADIENT_NORM, np.linalg.norm(grad))
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        flat_params -= (
            lr
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
    return network


def window_gradient(
    network: Network, state: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat gradient of the mean loss over a (steps, batch) window, and the final hidden state."""
    hidden, batch_size = state.shape
    flat_grads = np.zeros(sum(param.size for param in network), state.dtype)
    grads = network.viewing(flat_grads)
    state_masks = (inputs != EOS_SYMBOL).astype(state.dtype)
    cache, states = [], []
    for symbols, mask in zip(inputs, state_masks):
        prev_state = state * mask
        state, *activations = _step(network, prev_state, symbols)
        cache.append((prev_state, *activations))
        states.append(state.T)
    d_outputs = _compute_output_log_probs(
        network, np.concatenate(states), targets.ravel(), grads
    )[1].reshape(-1, batch_size, hidden)

    d_inputs = np.empty((len(inputs), batch_size, 3 * hidden), state.dtype)
    d_state = np.zeros_like(state)
    d_gates = np.empty((3 * hidden, batch_size), state.dtype)
    d_update, d_reset, d_candidate = np.split(d_gates, 3)
    for t in reversed(range(len(inputs))):
        prev_state, gates, candidate, recurrent_proj = cache[t]
        d_state += d_outputs[t].T
        d_state_gated = d_state * gates[:hidden]
        np.multiply(d_state_gated, 1 - candidate * candidate, out=d_candidate)
        np.multiply(d_state, candidate - prev_state, out=d_update)
        np.multiply(d_candidate, recurrent_proj, out=d_reset)
        d_gates[: 2 * hidden] *= gates * (2 - 2 * gates)
        d_inputs[t] = d_gates.T
        d_candidate *= gates[hidden:]
        grads.recurrent[:] += d_gates @ prev_state.T
        d_state = (
            d_state - d_state_gated + network.recurrent.T @ d_gates
        ) * state_masks[t]

    order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
    counts = np.bincount(inputs.ravel())
    seen_symbols = np.flatnonzero(counts)
    grads.inputs[seen_symbols] = np.add.reduceat(
        d_inputs.reshape(inputs.size, -1).take(order, 0),
        lengths_to_offsets(counts)[seen_symbols],
    )
    return flat_grads / inputs.size, state


def log_likelihoods(
    network: Network, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log-probability of each document. Every document must end with the EOS symbol.

    Documents run in parallel, sorted longest first, and each keeps its hidden state for its full length. The output
    layers are evaluated in batches of steps.
    """
    lengths = np.diff(offsets)
    starts = offsets[np.argsort(-lengths)]
    state = np.zeros((network.recurrent.shape[1], len(starts)), network.recurrent.dtype)
    log_probs = np.empty(len(symbols), state.dtype)
    states = []
    positions = []
    num_pending = 0
    batch_sizes = (len(starts) - np.cumsum(np.bincount(lengths))[:-1]).tolist()
    for step, batch_size in enumerate(batch_sizes):
        positions.append(starts[:batch_size] + step)
        state = _step(network, state[:, :batch_size], symbols[positions[-1] - 1])[0]
        states.append(state.T)
        num_pending += batch_size
        if num_pending >= _SCORING_BATCH_SIZE or step == len(batch_sizes) - 1:
            indices = np.concatenate(positions)
            log_probs[indices] = _compute_output_log_probs(
                network, np.concatenate(states), symbols[indices]
            )[0]
            states, positions, num_pending = [], [], 0
    return sum_segments(log_probs, offsets)


def _step(
    network: Network, state: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next state and, for backpropagation, both gates, the candidate and its recurrent projection."""
    hidden = len(state)
    input_proj = network.inputs.take(symbols, 0).T
    recurrent_proj = network.recurrent @ state
    # Equivalent to sigmoid(2x), but much faster than computing it with exponentials.
    gates = (
        np.tanh(recurrent_proj[: 2 * hidden] + input_proj[: 2 * hidden], order="C")
        * 0.5
        + 0.5
    )
    recurrent_proj = recurrent_proj[2 * hidden :]
    candidate = np.tanh(
        gates[hidden:] * recurrent_proj + input_proj[2 * hidden :], order="C"
    )
    return (
        state + gates[:hidden] * (candidate - state),
        gates,
        candidate,
        recurrent_proj,
    )


def _compute_output_log_probs(
    network: Network,
    states: np.ndarray,
    targets: np.ndarray,
    grads: Network | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability.

    If ``grads`` is given, write the output layer gradients to it and also return the gradient for ``states``.
    """
    num_classes, width, _ = network.member_weights.shape
    order = np.argsort(targets.astype(np.uint16), kind="stable")
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    states, (class_ids, member_ids) = states.take(order, 0), np.divmod(
        targets[order], width
    )
    class_spans = [
        slice(*bounds)
        for bounds in pairwise(
            np.searchsorted(class_ids, np.arange(num_classes + 1)).tolist()
        )
    ]

    class_logits = network.class_weights @ states.T + network.class_bias
    member_logits = np.empty((width, len(states)), states.dtype)
    for i, span in enumerate(class_spans):
        np.add(
            network.member_weights[i] @ states[span].T,
            network.member_bias[i],
            out=member_logits[:, span],
        )
    compute_grad = grads is not None
    log_probs = _softmax(class_logits, class_ids, compute_grad) + _softmax(
        member_logits, member_ids, compute_grad
    )
    if not compute_grad:
        return log_probs[inverse_order], None

    grads.class_weights[:] = class_logits @ states
    grads.class_bias[:] = class_logits.sum(axis=1, keepdims=True)
    d_states = class_logits.T @ network.class_weights
    for i, span in enumerate(class_spans):
        grads.member_weights[i] = member_logits[:, span] @ states[span]
        grads.member_bias[i] = member_logits[:, span].sum(axis=1, keepdims=True)
        d_states[span] += member_logits[:, span].T @ network.member_weights[i]
    return log_probs[inverse_order], d_states.take(inverse_order, 0)


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log-probability of each column's target row.

    ``logits`` is always overwritten. If ``compute_grad`` is set, it holds the loss gradient on return.
    """
    flat_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.ravel()[flat_indices] -= 1
    return target_logits - np.log(sum_exp)
