"""A bidirectional gated recurrent unit (GRU) network that labels every byte in a text window.

The cell follows Cho et al. (2014). Its gates and candidate use softsign, x / (1 + |x|), at a
quarter of the cost of tanh. The two directions are vectorised along an extra array axis.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding symbol for short windows. Its input weights stay zero, which keeps a zero state at zero,
# so the backward direction reaches the last real byte as if it started there.
PAD = 256

_VOCAB_SIZE = PAD + 1


class Network(NamedTuple):
    """GRU weights. The gate axis holds the update gate, reset gate and candidate, in that order."""

    inputs: np.ndarray  # (gate, direction, symbol, hidden)
    recurrent: np.ndarray  # (gate, direction, hidden, hidden)
    outputs: np.ndarray  # (direction, class, hidden)
    bias: np.ndarray  # (class, 1)


class _StepActivations(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Initialise small random weights, biasing the update gates to retain most of the state."""

    def sample_normal(std: float, *shape: int) -> np.ndarray:
        return rng.normal(0, std, shape).astype(np.float32)

    inputs = sample_normal(0.3, 3, 2, _VOCAB_SIZE, hidden_size)
    inputs[0] -= 1
    inputs[:, :, PAD] = 0
    std = hidden_size**-0.5
    recurrent = sample_normal(std, 3, 2, hidden_size, hidden_size)
    outputs = sample_normal(std, 2, num_classes, hidden_size)
    return Network(inputs, recurrent, outputs, np.zeros((num_classes, 1), np.float32))


def predict_positions(network: Network, windows: np.ndarray) -> np.ndarray:
    """Map symbols shaped (position, window) to probabilities shaped (position, class, window)."""
    states = np.stack(
        [
            step.after
            for step in _iter_forward_steps(network, _bidirectional_indices(windows))
        ]
    )
    return _probabilities(network, states)


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy over non-padding positions and its gradient, using BPTT."""
    symbols = _bidirectional_indices(windows)
    steps = list(_iter_forward_steps(network, symbols))
    states = np.stack([step.after for step in steps])
    errors = _probabilities(network, states)
    valid_mask = windows != PAD
    loss_weights = (valid_mask / valid_mask.sum()).astype(errors.dtype)
    window_idx = np.arange(len(labels))
    loss = -float((loss_weights * np.log(errors[:, labels, window_idx] + 1e-30)).sum())
    errors[:, labels, window_idx] -= 1
    errors *= loss_weights[:, None]

    grad_logits = np.stack([errors, errors[::-1]], axis=1)
    grads_from_outputs = grad_logits.swapaxes(2, 3) @ network.outputs
    grad_inputs = []
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_from_next = 0
    for step, grad_from_output in zip(steps[::-1], grads_from_outputs[::-1]):
        update, reset = step.gates
        grad_state = grad_from_next + grad_from_output
        grad_candidate = grad_state * update * (1 - np.abs(step.candidate)) ** 2
        grad_gates = np.stack(
            [
                grad_state * (step.candidate - step.before),
                grad_candidate * step.recalled,
            ]
        )
        grad_gates *= 0.5 * (1 - np.abs(2 * step.gates - 1)) ** 2
        grad_inputs.append(np.stack([*grad_gates, grad_candidate]))
        grad_hidden_proj = np.stack([*grad_gates, grad_candidate * reset])
        grad_recurrent += step.before.swapaxes(1, 2) @ grad_hidden_proj
        grad_from_next = grad_state * (1 - update) + (
            grad_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(0)

    grad_embeddings = _sum_by_symbol(np.stack(grad_inputs[::-1], axis=1), symbols)
    grad_output_weights = (grad_logits @ states).sum(0)
    return loss, Network(
        grad_embeddings,
        grad_recurrent,
        grad_output_weights,
        errors.sum((0, 2))[:, None],
    )


def train(
    network: Network,
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Train in place with Adam, decaying the learning rate to zero over `num_steps` batches."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step, (windows, labels) in zip(range(1, num_steps + 1), batches):
        _, grads = loss_and_gradient(network, windows, labels)
        norm = max(float(np.sqrt(sum((grad**2).sum() for grad in grads))), 1.0)
        step_size = (
            learning_rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input embedding table, shaped (step, direction, window)."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _iter_forward_steps(
    network: Network, symbols: np.ndarray
) -> Iterator[_StepActivations]:
    hidden_size = network.inputs.shape[-1]
    embeddings = network.inputs.reshape(3, 2 * _VOCAB_SIZE, hidden_size)
    state = np.zeros((*symbols.shape[1:], hidden_size), embeddings.dtype)
    for step_symbols in symbols:
        input_proj = embeddings.take(step_symbols, axis=1)
        hidden_proj = state @ network.recurrent
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        _softsign(candidate)
        next_state = candidate - state
        next_state *= gates[0]
        next_state += state
        yield _StepActivations(state, gates, hidden_proj[2], candidate, next_state)
        state = next_state


def _softsign(values: np.ndarray) -> None:
    scale = np.abs(values)
    scale += 1
    values /= scale


def _probabilities(network: Network, states: np.ndarray) -> np.ndarray:
    direction_logits = network.outputs @ states.swapaxes(2, 3)
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _sum_by_symbol(grads: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    hidden_size = grads.shape[-1]
    flat_idx = (symbols[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    sums = [
        np.bincount(flat_idx, grad.ravel(), 2 * _VOCAB_SIZE * hidden_size)
        for grad in grads
    ]
    grad_embeddings = (
        np.stack(sums).reshape(3, 2, _VOCAB_SIZE, hidden_size).astype(grads.dtype)
    )
    grad_embeddings[:, :, PAD] = 0
    return grad_embeddings
