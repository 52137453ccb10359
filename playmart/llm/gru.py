"""A byte-level bidirectional gated recurrent unit (GRU) network for sequence labelling.

Inputs are arrays of shape (time, batch), where each sequence is a short chunk of text. Both
directions are computed in the same vectorised operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads a sequence after its text. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256
_GATE_SATURATION = 30.0

_ADAM_DECAYS = 0.9, 0.99


class GRUWeights(NamedTuple):
    """Network weights. The gate axis holds the update gate, the reset gate and the candidate."""

    inputs: np.ndarray  # gate, direction, symbol, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


def init_weights(num_labels: int, units: int, rng: np.random.Generator) -> GRUWeights:
    """Initialise small random weights, biasing the update gates towards different timescales."""
    inputs = rng.normal(0, 0.2, (3, 2, PAD + 1, units))
    inputs[0] += np.linspace(-1, 2, units)
    inputs[0, :, PAD] = _GATE_SATURATION
    recurrent = rng.normal(0, 0.5 / np.sqrt(units), (3, 2, units, units))
    outputs = rng.normal(0, 1 / np.sqrt(units), (2, num_labels, units))
    weights = inputs, recurrent, outputs, np.zeros((num_labels, 1))
    return GRUWeights(*(array.astype(np.float32) for array in weights))


def predict_position_probabilities(
    network: GRUWeights, symbols: np.ndarray
) -> np.ndarray:
    """Return the label probabilities at each position, with shape (time, label, batch)."""
    return _compute_probabilities(network, _compute_hidden_states(network, symbols))


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    units: int,
    steps: int,
    batch_size: int = 128,
) -> GRUWeights:
    """Train a network with Adam on sequences that each have one zero-based integer label.

    Labels are sampled with equal probability, and training is deterministic.
    """
    rng = np.random.default_rng(0)
    network = init_weights(labels.max() + 1, units, rng)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    beta1, beta2 = _ADAM_DECAYS
    for step, batch_indices in enumerate(batches, 1):
        _, grads = compute_loss_and_gradient(
            network, symbols[:, batch_indices], labels[batch_indices]
        )
        clip_scale = 1 / max(1, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        learning_rate = (
            0.05
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - beta2**step)
            / (1 - beta1**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += (1 - beta1) * (clip_scale * grad - m)
            v += (1 - beta2) * (np.square(clip_scale * grad) - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-6)
    return network


def compute_loss_and_gradient(
    network: GRUWeights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, GRUWeights]:
    """Compute the mean per-position cross-entropy and its gradient by backpropagation through time."""
    activations: list[tuple[np.ndarray, ...]] = []
    states = _compute_hidden_states(network, symbols, activations)
    probabilities = _compute_probabilities(network, states)
    loss_weights = ((symbols != PAD) / (symbols != PAD).sum()).astype(states.dtype)[
        :, None
    ]
    one_hot = np.arange(len(network.bias))[:, None] == labels
    loss = -(loss_weights * one_hot * np.log(probabilities + 1e-30)).sum()

    grad_logits = _stack_bidirectional(loss_weights * (probabilities - one_hot))
    grad_outputs = np.swapaxes(grad_logits, 2, 3) @ network.outputs[:, None]
    grad_inputs = np.empty((3, *grad_outputs.shape), states.dtype)
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_state = np.zeros_like(states[:, 0])
    recurrent_transposed = np.swapaxes(network.recurrent, 2, 3).copy()
    for t in reversed(range(len(symbols))):
        update, reset, candidate, hidden_proj = activations[t]
        prev_state = states[:, t]
        grad_state += grad_outputs[:, t]
        grad_gates = grad_inputs[:, :, t]
        grad_gates[2] = grad_state * (1 - update) * (1 - candidate * candidate)
        grad_gates[1] = grad_gates[2] * hidden_proj * 2 * reset * (1 - reset)
        grad_gates[0] = (
            grad_state * (prev_state - candidate) * 2 * update * (1 - update)
        )
        grad_hidden_proj = grad_gates.copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += np.swapaxes(prev_state, 1, 2) @ grad_hidden_proj
        grad_state = grad_state * update + (
            grad_hidden_proj @ recurrent_transposed
        ).sum(axis=0)

    return loss, GRUWeights(
        _sum_gradients_by_input(grad_inputs, _input_weight_indices(symbols)),
        grad_recurrent,
        (grad_logits @ states[:, 1:]).sum(axis=1),
        grad_logits[0].sum(axis=(0, 2))[:, None],
    )


def _compute_hidden_states(
    network: GRUWeights, symbols: np.ndarray, activations: list | None = None
) -> np.ndarray:
    """Return the initial zero state and the state after each symbol, in each direction's order."""
    seq_len, batch_size = symbols.shape
    units = network.recurrent.shape[-1]
    states = np.zeros((2, seq_len + 1, batch_size, units), network.recurrent.dtype)
    input_weights = network.inputs.reshape(3, -1, units)
    indices = _input_weight_indices(symbols)
    for t in range(seq_len):
        prev_state = states[:, t]
        input_proj = input_weights.take(indices[:, t], axis=1)
        hidden_proj = prev_state @ network.recurrent
        gates, (update, reset, candidate) = input_proj[:2], input_proj
        gates += hidden_proj[:2]
        # Compute sigmoid(2x) in place as (1 + tanh(x)) / 2.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        np.tanh(candidate + reset * hidden_proj[2], out=candidate)
        np.add(candidate, update * (prev_state - candidate), out=states[:, t + 1])
        if activations is not None:
            activations.append((update, reset, candidate, hidden_proj[2]))
    return states


def _compute_probabilities(network: GRUWeights, states: np.ndarray) -> np.ndarray:
    forward, backward = network.outputs[:, None] @ np.swapaxes(states[:, 1:], 2, 3)
    logits = forward + backward[::-1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]])


def _input_weight_indices(symbols: np.ndarray) -> np.ndarray:
    """Return each symbol's row index in a gate's input weights; backward rows follow forward rows."""
    return np.stack([symbols, symbols[::-1] + PAD + 1], dtype=np.intp)


def _sum_gradients_by_input(grads: np.ndarray, indices: np.ndarray) -> np.ndarray:
    units = grads.shape[-1]
    flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
    sums = [
        np.bincount(flat_indices, gate_grad.ravel(), 2 * (PAD + 1) * units)
        for gate_grad in grads
    ]
    return np.reshape(sums, (3, 2, PAD + 1, units)).astype(grads.dtype)
