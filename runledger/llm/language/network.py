"""A bidirectional GRU that classifies every byte, trained with backpropagation through time.

Inputs are time-major byte arrays, with one row per position and one column per sequence. Both directions are
computed in the same loop, with the backward direction reading the rows in reverse.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from runledger.llm.adam import Adam
from runledger.llm.arrays import enumerate_runs, lengths_to_offsets

# Pads the positions before and after a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Texts are split into windows and batched. Each window classifies `_WINDOW` bytes, with `_CONTEXT` more on each side.
_WINDOW, _CONTEXT = 128, 8
# Hidden state values per batch and direction, sized so that the states and their gates fit in a CPU core's cache.
_STATE_BUDGET = 8192
_TRAINING_WINDOW = 48
_TRAINING_BATCH = 96
_LEARNING_RATE = 0.04


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass."""

    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    after: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. The gate order is reset, update, candidate (Cho et al., 2014)."""

    inputs: np.ndarray  # Axes: gate, 256 * direction + byte, unit
    recurrent: np.ndarray  # Axes: gate, direction, unit, unit
    outputs: np.ndarray  # Axes: direction, label, unit
    bias: np.ndarray  # Axes: label, 1

    @classmethod
    def random(cls, n_labels: int, units: int, rng: np.random.Generator) -> ByteGru:
        shapes = [
            (3, 512, units),
            (3, 2, units, units),
            (2, n_labels, units),
            (n_labels, 1),
        ]
        network = cls(
            *(
                rng.normal(0, 0.3 / np.sqrt(units), shape).astype(np.float32)
                for shape in shapes
            )
        )
        network.inputs[
            1
        ] += 0.75  # Bias the update gate towards keeping the previous state.
        return network

    def position_probabilities(
        self, sequences: np.ndarray, tape: list[_StepCache] | None = None
    ) -> np.ndarray:
        """Return probabilities indexed by (position, label, sequence). Record each step on `tape`, if given."""
        length, batch_size = sequences.shape
        state = np.zeros((2, batch_size, self.inputs.shape[-1]), self.inputs.dtype)
        direction_logits = np.empty(
            (length, 2, len(self.bias), batch_size), state.dtype
        )
        for position, input_ids in enumerate(_input_indices(sequences)):
            gates = self.inputs.take(input_ids, axis=1)
            state_proj = state @ self.recurrent
            gates[:2] += state_proj[:2]
            _scaled_sigmoid_inplace(gates[:2])
            reset, update, candidate = gates
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= update
            next_state += candidate
            np.matmul(
                self.outputs, next_state.swapaxes(1, 2), out=direction_logits[position]
            )
            if tape is not None:
                tape.append(_StepCache(state, gates, state_proj[2], next_state))
            state = next_state
        scores = direction_logits[:, 0] + direction_logits[::-1, 1] + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def loss_and_gradient(
        self, sequences: np.ndarray, labels: np.ndarray
    ) -> tuple[float, ByteGru]:
        """Compute the per-byte cross-entropy against each sequence's label, and its gradient.

        The loss is averaged within each sequence and then across the batch.
        """
        tape: list[_StepCache] = []
        errors = self.position_probabilities(sequences, tape)
        batch_indices = np.arange(len(labels))
        is_text = sequences != PADDING
        loss_weights = (is_text / is_text.sum(axis=0).clip(1) / len(labels)).astype(
            errors.dtype
        )
        loss = -float(
            (loss_weights * np.log(errors[:, labels, batch_indices] + 1e-30)).sum()
        )
        errors[:, labels, batch_indices] -= 1
        errors *= loss_weights[:, None]

        d_logits = np.stack([errors, errors[::-1]], axis=1)
        d_state_from_logits = d_logits.swapaxes(2, 3) @ self.outputs
        d_inputs = np.empty((len(tape), *tape[0].gates.shape), errors.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        recurrent_transposed = np.ascontiguousarray(self.recurrent.swapaxes(2, 3))
        for position, (
            prev_state,
            (reset, update, candidate),
            state_proj,
            _,
        ) in reversed(list(enumerate(tape))):
            d_state = d_state + d_state_from_logits[position]
            d_gates = d_inputs[position]
            d_candidate = d_state * (1 - update)
            d_gates[2] = d_candidate * (1 - candidate * candidate)
            d_gates[1] = 2 * d_candidate * update * (prev_state - candidate)
            d_gates[0] = 2 * d_gates[2] * state_proj * reset * (1 - reset)
            d_state_proj = d_gates.copy()
            d_state_proj[2] *= reset
            d_recurrent += prev_state.swapaxes(1, 2) @ d_state_proj
            d_state = d_state * update + (d_state_proj @ recurrent_transposed).sum(
                axis=0
            )
        d_outputs = (d_logits @ np.stack([step.after for step in tape])).sum(axis=0)
        d_bias = errors.sum(axis=(0, 2))[:, None]
        return loss, ByteGru(
            _sum_by_symbol(d_inputs, _input_indices(sequences)),
            d_recurrent,
            d_outputs,
            d_bias,
        )

    def text_probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the mean per-byte label probabilities for each text in `data`, or zeros for an empty text."""
        lengths = np.diff(offsets)
        text_ids, window_ids = enumerate_runs(-(-lengths // _WINDOW))
        totals = np.zeros((len(lengths), len(self.bias)))
        batch_size = max(_STATE_BUDGET // self.inputs.shape[-1], 1)
        for i in range(0, len(text_ids), batch_size):
            batch_text_ids = text_ids[i : i + batch_size]
            starts = window_ids[i : i + batch_size] * _WINDOW - _CONTEXT
            windows = _extract_windows(
                data, offsets, batch_text_ids, starts, _WINDOW + 2 * _CONTEXT
            )
            probs = self.position_probabilities(windows)[_CONTEXT:-_CONTEXT]
            probs *= windows[_CONTEXT:-_CONTEXT, None] != PADDING
            np.add.at(totals, batch_text_ids, probs.sum(axis=0).T)
        return totals / lengths.clip(1)[:, None]


def train(
    texts: Sequence[bytes], labels: np.ndarray, units: int, steps: int, seed: int
) -> ByteGru:
    """Train a network on random windows of non-empty `texts`. `labels` are zero-based class indices."""
    rng = np.random.default_rng(seed)
    network = ByteGru.random(labels.max() + 1, units, rng)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(lengths)
    optimizer = Adam(network)
    for step in range(steps):
        text_ids = rng.integers(len(texts), size=_TRAINING_BATCH)
        starts = (
            rng.integers((lengths[text_ids] - _TRAINING_WINDOW + 2 * _CONTEXT).clip(1))
            - _CONTEXT
        )
        windows = _extract_windows(data, offsets, text_ids, starts, _TRAINING_WINDOW)
        _, gradient = network.loss_and_gradient(windows, labels[text_ids])
        optimizer.step(gradient, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return network


def _extract_windows(
    data: np.ndarray,
    offsets: np.ndarray,
    text_ids: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Return one column per entry of `text_ids`, holding `length` bytes from `starts`, padded outside the text."""
    positions = offsets[text_ids] + starts + np.arange(length)[:, None]
    in_bounds = (positions >= offsets[text_ids]) & (positions < offsets[text_ids + 1])
    return np.where(in_bounds, data.take(positions, mode="clip"), np.uint8(PADDING))


def _input_indices(sequences: np.ndarray) -> np.ndarray:
    """Return the row indices into `ByteGru.inputs` for each (step, direction, sequence)."""
    forward = sequences.astype(np.intp)
    return np.stack([forward, forward[::-1] + 256], axis=1)


def _scaled_sigmoid_inplace(values: np.ndarray) -> None:
    """Compute `sigmoid(2 * values)` in place, using NumPy's fast `tanh`."""
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _sum_by_symbol(gradients: np.ndarray, input_ids: np.ndarray) -> np.ndarray:
    flat_ids = input_ids.ravel()
    by_unit = gradients.transpose(1, 4, 0, 2, 3).reshape(3, -1, len(flat_ids))
    sums = [[np.bincount(flat_ids, unit, 512) for unit in gate] for gate in by_unit]
    return np.array(sums, gradients.dtype).swapaxes(1, 2)
