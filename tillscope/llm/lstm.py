"""A small bidirectional LSTM for binary sequence labelling, implemented in NumPy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillscope.llm.words import lengths_to_offsets, concat_ranges

_DIRECTIONS = ("forward", "backward")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class _LSTMPass:
    """A single-direction pass over a batch of sequences, caching activations for backpropagation.

    Items are ordered by time step, longest sequence first. Each step then operates on a contiguous
    slice of rows, so variable-length sequences need no padding.
    """

    def __init__(
        self,
        input_proj: np.ndarray,
        recurrent_weights: np.ndarray,
        lengths: np.ndarray,
        backward: bool,
    ):
        steps = concat_ranges(np.zeros_like(lengths), lengths)
        seq_lengths = np.repeat(lengths, lengths)
        steps = seq_lengths - 1 - steps if backward else steps
        self._order = np.lexsort((-seq_lengths, steps))
        self._restore = np.argsort(self._order)
        starts = lengths_to_offsets(np.bincount(steps))
        batch_sizes = np.bincount(steps)
        # The trailing rows of zeros serve as the initial states.
        self._steps = [
            (slice(curr, curr + batch_size), slice(prev, prev + batch_size))
            for curr, prev, batch_size in zip(starts, np.roll(starts, 1), batch_sizes)
        ]
        self._loop, self._gates = recurrent_weights, input_proj[self._order]
        self._hidden = np.zeros(
            (len(input_proj) + len(lengths), len(recurrent_weights)), input_proj.dtype
        )
        self._cells = np.zeros_like(self._hidden)

        hidden_size = len(recurrent_weights)
        for curr, prev in self._steps:
            gates = self._gates[curr]
            gates += self._hidden[prev] @ recurrent_weights
            gates[:, :-hidden_size] = _sigmoid(gates[:, :-hidden_size])
            gates[:, -hidden_size:] = np.tanh(gates[:, -hidden_size:])
            input_gate, forget_gate, output_gate, candidate = self._parts(gates)
            self._cells[curr] = forget_gate * self._cells[prev] + input_gate * candidate
            self._hidden[curr] = output_gate * np.tanh(self._cells[curr])
        self.states = self._hidden[self._restore]

    def slopes(self, grad_state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate `grad_state` to get gradients for `input_proj` and `recurrent_weights`."""
        grad_hidden = np.zeros_like(self._hidden)
        grad_cells = np.zeros_like(self._cells)
        grad_hidden[: len(grad_state)] = grad_state[self._order]
        grad_proj = np.empty_like(self._gates)
        grad_recurrent = np.zeros_like(self._loop)
        for curr, prev in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = self._parts(
                self._gates[curr]
            )
            cell_tanh = np.tanh(self._cells[curr])
            grad_cell = grad_cells[curr] + grad_hidden[curr] * output_gate * (
                1 - cell_tanh**2
            )
            grad_proj[curr] = np.hstack(
                [
                    grad_cell * candidate * input_gate * (1 - input_gate),
                    grad_cell * self._cells[prev] * forget_gate * (1 - forget_gate),
                    grad_hidden[curr] * cell_tanh * output_gate * (1 - output_gate),
                    grad_cell * input_gate * (1 - candidate**2),
                ]
            )
            grad_cells[prev] = grad_cell * forget_gate
            grad_hidden[prev] += grad_proj[curr] @ self._loop.T
            grad_recurrent += self._hidden[prev].T @ grad_proj[curr]
        return grad_proj[self._restore], grad_recurrent

    @staticmethod
    def _parts(gates: np.ndarray) -> np.ndarray:
        return gates.reshape(len(gates), 4, -1).swapaxes(0, 1)


@dataclass(frozen=True, eq=False)
class SequenceLabeller:
    """An embedding layer, a bidirectional LSTM, and a logistic layer over their outputs."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, n_features: int, embedding: int = 32, hidden: int = 16
    ) -> SequenceLabeller:
        """Initialise small random weights, so features unseen in training have little effect."""
        rng = np.random.default_rng(0)
        weights = {
            "embed": rng.normal(0, 0.01, (n_features, embedding)),
            "embed bias": np.zeros(embedding),
            "output": rng.normal(0, 0.3, embedding + 2 * hidden),
            "output bias": np.zeros(1),
        }
        for direction in _DIRECTIONS:
            weights[f"{direction} drive"] = rng.normal(
                0, embedding**-0.5, (embedding, 4 * hidden)
            )
            weights[f"{direction} loop"] = rng.normal(
                0, 0.5 * hidden**-0.5, (hidden, 4 * hidden)
            )
            weights[f"{direction} bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], hidden)
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def chances(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a probability per row of `inputs`, concatenated sequences of these `lengths`."""
        return self._run(inputs, lengths)[0]

    def slopes(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        probs, embedded, lstm_passes, features = self._run(inputs, lengths)
        grad_logits = ((probs - labels) / len(labels)).astype(inputs.dtype)
        grads = {
            "output": features.T @ grad_logits,
            "output bias": grad_logits.sum(keepdims=True),
        }
        grad_embedded, grad_states = np.hsplit(
            np.outer(grad_logits, weights["output"]), [embedded.shape[1]]
        )
        for direction, lstm_pass, grad_state in zip(
            _DIRECTIONS, lstm_passes, np.hsplit(grad_states, 2)
        ):
            grad_proj, grads[f"{direction} loop"] = lstm_pass.slopes(grad_state)
            grads[f"{direction} drive"], grads[f"{direction} bias"] = (
                embedded.T @ grad_proj,
                grad_proj.sum(0),
            )
            grad_embedded += grad_proj @ weights[f"{direction} drive"].T
        grad_embedded *= 1 - embedded**2
        return {
            **grads,
            "embed": inputs.T @ grad_embedded,
            "embed bias": grad_embedded.sum(0),
        }

    def train(
        self,
        examples: Sequence[tuple[np.ndarray, np.ndarray]],
        steps: int,
        batch_size: int = 24,
    ) -> None:
        """Train on non-empty (inputs, labels) sequences using AdamW and learning rate decay."""
        rng = np.random.default_rng(0)
        exp_avg = {name: np.zeros_like(values) for name, values in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step in range(1, steps + 1):
            inputs, labels = zip(
                *[examples[n] for n in rng.integers(len(examples), size=batch_size)]
            )
            lengths = np.array([len(sequence) for sequence in labels])
            grads = self.slopes(
                np.vstack(inputs, dtype=np.float32), lengths, np.hstack(labels)
            )
            learning_rate = 0.02 * (1 - step / (steps + 1))
            for name, grad in grads.items():
                exp_avg[name] += 0.1 * (grad - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-5
                update = (
                    exp_avg[name] / (1 - 0.9**step) / denom + 0.05 * self.weights[name]
                )
                self.weights[name] -= learning_rate * update

    def _run(self, inputs: np.ndarray, lengths: np.ndarray) -> tuple:
        weights = self.weights
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed bias"])
        lstm_passes = [
            _LSTMPass(
                embedded @ weights[f"{direction} drive"] + weights[f"{direction} bias"],
                weights[f"{direction} loop"],
                lengths,
                backward=direction == "backward",
            )
            for direction in _DIRECTIONS
        ]
        features = np.hstack(
            [embedded, *[lstm_pass.states for lstm_pass in lstm_passes]]
        )
        probs = _sigmoid(features @ weights["output"] + weights["output bias"])
        return probs, embedded, lstm_passes, features
