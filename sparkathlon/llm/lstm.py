"""A bidirectional LSTM for batched sequence labeling, with forward and backward passes in NumPy."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(inputs: int, hidden_size: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights.

    The first axis of the LSTM cell weights is the direction. The gate order is input, forget, output, candidate.
    """

    def sample_normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
    bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "input": sample_normal(2, inputs, 4 * hidden_size),
        "recurrent": sample_normal(2, hidden_size, 4 * hidden_size),
        "bias": bias,
        "output": sample_normal(2 * hidden_size + inputs + 1, 1)[:, 0],
    }


class ForwardPass:
    """A forward pass over a batch of concatenated sequences, with one item per row of ``inputs``.

    Each time step processes all sequences in both directions. Sequences are sorted by descending length within a step,
    so no padding is needed.
    """

    def __init__(
        self, weights: Weights, inputs: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._weights = weights
        hidden_size = weights["recurrent"].shape[1]
        seq_start = np.repeat(np.cumsum(lengths) - lengths, lengths)
        seq_length = np.repeat(lengths, lengths)
        time_step = np.arange(len(inputs)) - seq_start
        forward_order = np.lexsort((-seq_length, time_step))
        self._order = np.stack(
            [forward_order, (seq_start + seq_length - 1 - time_step)[forward_order]]
        )
        self._steps = list(pairwise([0, *np.cumsum(np.bincount(time_step)).tolist()]))

        self._inputs = inputs[self._order]
        self._gates = self._inputs @ weights["input"] + weights["bias"]
        self._before, self._memory_before, self._squashed, hidden_states = np.zeros(
            (4, 2, len(inputs), hidden_size), inputs.dtype
        )
        hidden = cell = np.zeros((2, len(lengths), hidden_size), inputs.dtype)
        for start, stop in self._steps:
            self._before[:, start:stop] = hidden = hidden[:, : stop - start]
            self._memory_before[:, start:stop] = cell = cell[:, : stop - start]
            gates = self._gates[:, start:stop]
            gates += hidden @ weights["recurrent"]
            gates[..., : 3 * hidden_size] = sigmoid(gates[..., : 3 * hidden_size])
            np.tanh(gates[..., 3 * hidden_size :], out=gates[..., 3 * hidden_size :])
            input_gate, forget_gate, output_gate, candidate = (
                gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)
            )
            cell = forget_gate * cell + input_gate * candidate
            self._squashed[:, start:stop] = cell_tanh = np.tanh(cell)
            hidden_states[:, start:stop] = hidden = output_gate * cell_tanh
        self._seen = np.hstack(
            [
                *self._by_item(hidden_states),
                inputs,
                np.ones((len(inputs), 1), inputs.dtype),
            ]
        )
        self.logits = self._seen @ weights["output"]

    def _by_item(self, time_major: np.ndarray) -> np.ndarray:
        reordered = np.empty_like(time_major)
        reordered[np.arange(2)[:, None], self._order] = time_major
        return reordered

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate through time and return the loss gradients with respect to the weights and the inputs."""
        weights = self._weights
        hidden_size = weights["recurrent"].shape[1]
        grad_hidden_states = grad_logits[self._order][..., None] * weights["output"][
            : 2 * hidden_size
        ].reshape(2, 1, hidden_size)
        grad_cell_states = np.zeros_like(grad_hidden_states)
        input_gate, forget_gate, output_gate, candidate = np.split(
            self._gates, 4, axis=2
        )
        dhidden_dcell = output_gate * (1 - self._squashed**2)
        grad_gates = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                self._memory_before * forget_gate * (1 - forget_gate),
                self._squashed * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        for step, (start, stop) in reversed(list(enumerate(self._steps))):
            grad_hidden = grad_hidden_states[:, start:stop]
            grad_cell = (
                grad_cell_states[:, start:stop]
                + grad_hidden * dhidden_dcell[:, start:stop]
            )
            grad_gates[:, start:stop] *= np.concatenate(
                [grad_cell, grad_cell, grad_hidden, grad_cell], axis=2
            )
            if step:
                prev_rows = slice(
                    prev_start := self._steps[step - 1][0], prev_start + stop - start
                )
                grad_hidden_states[:, prev_rows] += (
                    grad_gates[:, start:stop] @ weights["recurrent"].mT
                )
                grad_cell_states[:, prev_rows] = grad_cell * forget_gate[:, start:stop]
        grad_weights = {
            "input": self._inputs.mT @ grad_gates,
            "recurrent": self._before.mT @ grad_gates,
            "bias": grad_gates.sum(axis=1, keepdims=True),
            "output": grad_logits @ self._seen,
        }
        grad_lstm_inputs = self._by_item(grad_gates @ weights["input"].mT).sum(axis=0)
        return grad_weights, grad_lstm_inputs + np.outer(
            grad_logits, weights["output"][2 * hidden_size : -1]
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)
