"""A binary linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

A sequence is a list of items, each a list of feature names. The score of a labelling is the sum of the feature
weights of the items labelled 1, plus a transition weight for each pair of adjacent labels.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from runledger.llm.adam import Adam
from runledger.llm.arrays import enumerate_runs

FeatureSequence = Sequence[Sequence[str]]

_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class LinearChainCrf:
    """A trained CRF. `transitions[a][b]` is the weight of label b following a. Unknown features have zero weight."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the highest-scoring labels using Viterbi decoding. Ties resolve to label 0."""
        if not sequence:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        first, *rest = (
            math.fsum([self.weights.get(name, 0.0) for name in item])
            for item in sequence
        )
        best_0, best_1, backpointers = 0.0, first, []
        for score in rest:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 > best_0]
        for previous_labels in reversed(backpointers):
            labels.append(previous_labels[labels[-1]])
        return labels[::-1]


class CrfLoss:
    """The negative log-likelihood of labelled sequences, vectorised across sequences at each position."""

    def __init__(
        self, sequences: Sequence[FeatureSequence], labels: Sequence[Sequence[bool]]
    ):
        items = [sorted(item) for sequence in sequences for item in sequence]
        self.names = sorted({name for item in items for name in item})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        self._features = np.array(
            [feature_ids[name] for item in items for name in item], np.int64
        )
        self._items, _ = enumerate_runs(
            np.array([len(item) for item in items], np.int64)
        )
        self._labels = np.array(
            [label for sequence in labels for label in sequence], np.int64
        )
        lengths = np.array(
            [len(sequence) for sequence in sequences if sequence], np.int64
        )
        self._chains, positions = enumerate_runs(lengths)
        self._lasts = np.cumsum(lengths) - 1
        self._followers = np.flatnonzero(positions)
        self._by_place = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
        )[1:-1]

    def loss_and_gradient(
        self, weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the loss and gradients (expected minus observed counts) with the forward-backward algorithm."""
        scores = np.zeros((len(self._labels), 2))
        scores[:, 1] = np.bincount(self._items, weights[self._features], len(scores))
        forward = scores.copy()
        backward = np.zeros_like(scores)
        factors = np.exp(transitions)
        for items in self._by_place:
            forward[items] += _log_matmul(forward[items - 1], factors)
        for items in reversed(self._by_place):
            backward[items - 1] = _log_matmul(
                scores[items] + backward[items], factors.T
            )
        log_partition = np.logaddexp.reduce(forward[self._lasts], axis=1)
        backward -= log_partition[self._chains, None]

        next_ids = self._followers
        pair_probs = np.exp(
            forward[next_ids - 1, :, None]
            + transitions
            + (scores[next_ids] + backward[next_ids])[:, None]
        )
        observed = np.bincount(
            2 * self._labels[next_ids - 1] + self._labels[next_ids], minlength=4
        ).reshape(2, 2)
        errors = np.exp(forward[:, 1] + backward[:, 1]) - self._labels
        loss = (
            log_partition.sum()
            - scores[:, 1] @ self._labels
            - (transitions * observed).sum()
        )
        return loss, [
            np.bincount(self._features, errors[self._items], len(weights)),
            pair_probs.sum(axis=0) - observed,
        ]


def train_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[bool]],
    steps: int = 80,
    l2: float = 0.5,
) -> LinearChainCrf:
    """Fit a CRF by minimising the negative log-likelihood plus `l2 / 2` times the sum of squared weights."""
    objective = CrfLoss(sequences, labels)
    parameters = [np.zeros(len(objective.names)), np.zeros((2, 2))]
    optimizer = Adam(parameters)
    for step in range(steps):
        _, gradients = objective.loss_and_gradient(*parameters)
        penalised = [
            gradient + l2 * values
            for gradient, values in zip(gradients, parameters, strict=True)
        ]
        optimizer.step(penalised, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return LinearChainCrf(
        dict(zip(objective.names, parameters[0].tolist(), strict=True)),
        parameters[1].tolist(),
    )


def _log_matmul(log_values: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Compute `log(exp(log_values) @ factors)` without overflow."""
    row_max = np.maximum(log_values[:, :1], log_values[:, 1:])
    return np.log(np.exp(log_values - row_max) @ factors) + row_max
