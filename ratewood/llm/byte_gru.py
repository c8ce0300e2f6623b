"""A NumPy implementation of a bidirectional GRU for per-byte classification.

Input byte arrays have shape (step, sequence). Each direction computes::

    update    = sigmoid(inputs[0][byte] + state @ recurrent[0])
    reset     = sigmoid(inputs[1][byte] + state @ recurrent[1])
    candidate = tanh(inputs[2][byte] + reset * (state @ recurrent[2]))
    state    += update * (candidate - state)

A byte's label probabilities are a softmax over a linear projection of both hidden states.
"""

from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. Its update gate is closed, so the hidden state is unchanged.
PADDING = 0xFF
_CLOSED_GATE_LOGIT = -100.0

_LEARNING_RATE = 0.03
_ADAM_DECAYS = (0.9, 0.99)
_MAX_GRADIENT_NORM = 1.0


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probs = np.exp(logits - logits.max(axis=axis, keepdims=True))
    probs /= probs.sum(axis=axis, keepdims=True)
    return probs


class ByteGru(NamedTuple):
    """GRU weights, or the gradients with respect to them.

    Attributes:
        inputs: Input weights of shape (gate, direction, byte, unit).
        recurrent: Recurrent weights of shape (gate, direction, unit, unit).
        outputs: Output weights of shape (direction, unit, label).
        bias: Output bias of shape (label,).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, n_units: int, n_labels: int, rng: np.random.Generator
    ) -> "ByteGru":
        shapes = (
            (3, 2, 256, n_units),
            (3, 2, n_units, n_units),
            (2, n_units, n_labels),
            n_labels,
        )
        stddevs = 0.1, n_units**-0.5, n_units**-0.5, 0.0
        network = cls(
            *(np.float32(rng.normal(0, *args)) for args in zip(stddevs, shapes))
        )
        network.inputs[0, :, PADDING] = _CLOSED_GATE_LOGIT
        return network

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """Return per-byte label probabilities with shape (step, label, sequence)."""
        n_steps, n_sequences = data.shape
        logits = np.empty((n_steps, len(self.bias), n_sequences), self.bias.dtype)
        logits[:] = self.bias[:, None]
        data = data.astype(np.intp, order="C")
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so halving the weights saves a third of the operations.
        inputs = self.inputs * np.float32([0.5, 0.5, 1.0])[:, None, None, None]
        recurrent = self.recurrent / 2
        for direction, steps in enumerate((range(n_steps), reversed(range(n_steps)))):
            w_input = inputs[:, direction].copy()
            w_hidden = recurrent[:, direction].copy()
            w_output = self.outputs[direction].T.copy()
            state = np.zeros((n_sequences, w_hidden.shape[-1]), logits.dtype)
            for step in steps:
                gates = w_input.take(data[step], axis=1)
                hidden_proj = state @ w_hidden
                doubled_gates, delta = gates[:2], hidden_proj[2]
                doubled_gates += hidden_proj[:2]
                np.tanh(doubled_gates, out=doubled_gates)
                doubled_gates += 1
                delta *= doubled_gates[1]
                delta += gates[2]
                np.tanh(delta, out=delta)
                delta -= state
                delta *= doubled_gates[0]
                delta *= 0.5
                state += delta
                logits[step] += w_output @ state.T
        return _softmax(logits, axis=1)

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Backpropagate the mean per-byte cross-entropy through time in both directions at once."""
        n_steps, n_sequences = data.shape
        n_units = self.outputs.shape[1]
        input_ids = np.stack([data, data[::-1] + np.intp(256)], axis=1)
        gates = self.inputs.reshape(3, -1, n_units)[:, input_ids].swapaxes(0, 1).copy()
        hidden_projs = np.empty_like(gates)
        states = np.zeros((n_steps + 1, 2, n_sequences, n_units), gates.dtype)
        for step, (gate, hidden_proj) in enumerate(zip(gates, hidden_projs)):
            hidden_proj[:] = states[step] @ self.recurrent
            gate[:2] = _sigmoid(gate[:2] + hidden_proj[:2])
            gate[2] = np.tanh(gate[2] + gate[1] * hidden_proj[2])
            states[step + 1] = states[step] + gate[0] * (gate[2] - states[step])

        output_projs = states[1:] @ self.outputs
        d_logits = _softmax(
            output_projs[:, 0] + output_projs[::-1, 1] + self.bias, axis=2
        )
        d_logits[:, np.arange(n_sequences), labels] -= 1
        valid_mask = data != PADDING
        d_logits *= (valid_mask / max(valid_mask.sum(), 1))[:, :, None]
        d_output_projs = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_states = d_output_projs @ self.outputs.swapaxes(1, 2).copy()
        d_inputs = np.empty_like(gates)
        d_hidden_projs = np.empty_like(gates)
        w_hidden_t = self.recurrent.swapaxes(2, 3).copy()
        d_carry = 0
        for step in reversed(range(n_steps)):
            (update, reset, candidate), d_state = gates[step], d_states[step] + d_carry
            d_input = d_inputs[step]
            d_hidden_proj = d_hidden_projs[step]
            d_input[0] = d_state * (candidate - states[step]) * update * (1 - update)
            d_input[2] = d_state * update * (1 - candidate**2)
            d_hidden_proj[2] = d_input[2] * reset
            d_input[1] = d_hidden_proj[2] * hidden_projs[step, 2] * (1 - reset)
            d_hidden_proj[:2] = d_input[:2]
            d_carry = d_state * (1 - update) + (d_hidden_proj @ w_hidden_t).sum(axis=0)

        flat_indices = (
            np.arange(self.inputs.size)
            .reshape(3, -1, n_units)[:, input_ids]
            .swapaxes(0, 1)
        )
        d_w_input = np.bincount(
            flat_indices.ravel(), d_inputs.ravel(), self.inputs.size
        )
        return ByteGru(
            d_w_input.reshape(self.inputs.shape).astype(gates.dtype),
            (states[:-1, None].swapaxes(3, 4) @ d_hidden_projs).sum(axis=0),
            (states[1:].swapaxes(2, 3) @ d_output_projs).sum(axis=0),
            d_logits.sum(axis=(0, 1)),
        )


def train_byte_gru(
    data: np.ndarray,
    labels: np.ndarray,
    n_units: int,
    n_updates: int,
    batch_size: int,
    seed: int,
) -> ByteGru:
    """Train a GRU on sequences with one label each, using Adam with learning rate decay."""
    rng = np.random.default_rng(seed)
    network = ByteGru.untrained(n_units, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _ADAM_DECAYS
    )
    for step in range(1, n_updates + 1):
        batch_indices = rng.integers(len(labels), size=batch_size)
        gradients = network.gradients(data[:, batch_indices], labels[batch_indices])
        grad_norm = np.sqrt(sum(np.sum(gradient**2) for gradient in gradients))
        learning_rate = _LEARNING_RATE * min(1, 2 * (n_updates + 1 - step) / n_updates)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient /= max(1, grad_norm / _MAX_GRADIENT_NORM)
            for moment, value, decay in zip(
                (m, v), (gradient, gradient**2), _ADAM_DECAYS
            ):
                moment += (value - moment) * (1 - decay) / (1 - decay**step)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
