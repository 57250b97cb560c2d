"""A sparse rule ensemble (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow gradient-boosted trees are fitted to the training examples. The path to each node becomes a candidate rule, a
conjunction of threshold conditions on statistics. L1-regularized logistic regression then selects a sparse subset.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_SHRINKAGE = 0.3
_MIN_NODE_ROWS = 2
_QUANTILES = 64
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 30, 50, 1e-4


class SplitCondition(NamedTuple):
    """A threshold condition: `statistic > limit` if `is_above`, else `statistic <= limit`."""

    statistic: str
    is_above: bool
    limit: float

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        return (
            statistics[self.statistic] > self.limit
            if self.is_above
            else statistics[self.statistic] <= self.limit
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.limit:.4g}"


Rule = tuple[SplitCondition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds for label 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as a column expression over a struct of statistics."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
    penalty: float,
    seed: int,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. If either class is missing, return only the smoothed class prior.

    The L1 penalty is `penalty / sqrt(n_examples)`, since noise falls with sample size, and is higher for longer rules.
    """
    n_positives = int(labels.sum())
    prior = math.log((n_positives + 1) / (len(labels) - n_positives + 1))
    if n_positives in (0, len(labels)):
        return RuleEnsemble(prior, {})
    # Deduplicate rules that match the same examples, keeping the shortest.
    paths = sorted(
        _generate_candidate_rules(
            statistics, labels, prior, n_trees, max_depth, np.random.default_rng(seed)
        ),
        key=len,
    )
    rules = list(
        {
            np.packbits(_evaluate_rule(path, statistics)).tobytes(): path
            for path in reversed(paths)
        }.values()
    )
    features = np.array(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, statistics) for rule in rules),
        ]
    )
    penalties = (
        penalty
        / math.sqrt(len(labels))
        * np.array([0, *(1 + 0.25 * (len(rule) - 1) for rule in rules)])
    )
    intercept, *weights = fit_lasso_logistic(features.T, labels, penalties).tolist()
    return RuleEnsemble(
        intercept,
        {rule: weight for rule, weight in zip(rules, weights, strict=True) if weight},
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimize the mean logistic loss on boolean `features` plus `penalties @ abs(weights)`.

    Each Newton step solves a quadratic approximation by coordinate descent over the active set: features with a
    nonzero weight or a gradient whose magnitude exceeds their penalty.
    """
    _, first_indices, pattern_ids = np.unique(
        np.packbits(features, axis=1), axis=0, return_index=True, return_inverse=True
    )
    features = features[first_indices].astype(np.float64)
    freqs = np.bincount(pattern_ids) / len(labels)
    positive_freqs = np.bincount(pattern_ids, labels) / len(labels)

    def objective(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            freqs @ np.logaddexp(0, logits)
            - positive_freqs @ logits
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        gradient = (freqs * probs - positive_freqs) @ features
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties))
        scaled = (
            features[:, active] * np.sqrt(freqs * probs * (1 - probs) + 1e-12)[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = _coordinate_descent(
            scaled.T @ scaled, gradient[active], weights[active], penalties[active]
        )
        while (
            objective(weights + step) > objective(weights)
            and np.abs(step).max() >= _TOLERANCE
        ):
            step /= 2
        weights += step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_SWEEPS):
        prev_weights = weights.copy()
        for index in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = weights[index] * hessian[index, index] - gradient[index]
            new_weight = (
                math.copysign(max(abs(rho) - penalties[index], 0), rho)
                / hessian[index, index]
            )
            gradient += hessian[index] * (new_weight - weights[index])
            weights[index] = new_weight
        if np.abs(weights - prev_weights).max(initial=0) < _TOLERANCE:
            break
    return weights - initial_weights


def _generate_candidate_rules(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield the path to every non-root node. Each tree samples about half of the statistics to diversify the rules."""
    split_points = {
        name: _candidate_split_points(values) for name, values in statistics.items()
    }
    bins = {
        name: np.searchsorted(split_points[name], values)
        for name, values in statistics.items()
    }
    logits = np.full(len(labels), prior)
    for _ in range(n_trees):
        probs = _sigmoid(logits)
        residuals, hessians = labels - probs, probs * (1 - probs)
        sampled_names = rng.permutation(list(statistics))[
            : len(statistics) // 2 + 1
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = (
                (
                    *_find_best_split(
                        bins[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in sampled_names
            )
            gain, split_bin, name = max(splits) if len(path) < max_depth else (0, 0, "")
            if gain <= 0:
                logits[rows] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            values, is_right = statistics[name][rows], bins[name][rows] > split_bin
            threshold = float(values[~is_right].max() + values[is_right].min()) / 2
            for is_above in (False, True):
                nodes.append(
                    (
                        (*path, SplitCondition(name, is_above, threshold)),
                        rows[is_right == is_above],
                    )
                )
                yield nodes[-1][0]


def _candidate_split_points(values: np.ndarray) -> np.ndarray:
    """Return quantiles plus the values just below the widest gaps, which tend to separate types of text."""
    distinct = np.unique(values)
    gap_starts = distinct[np.argsort(np.diff(distinct), kind="stable")[-_QUANTILES:]]
    return np.unique(
        np.concatenate(
            [
                np.quantile(values, np.linspace(0, 1, _QUANTILES), method="lower"),
                gap_starts,
            ]
        )
    )


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the largest loss reduction from splitting after a bin, and the index of that bin."""
    cum_rows, cum_resid, cum_hess = (
        np.cumsum(np.bincount(bins, values)) for values in (None, residuals, hessians)
    )
    gains = (
        cum_resid**2 / (cum_hess + 1)
        + (cum_resid[-1] - cum_resid) ** 2 / (cum_hess[-1] - cum_hess + 1)
        - cum_resid[-1] ** 2 / (cum_hess[-1] + 1)
    )
    gains[np.minimum(cum_rows, cum_rows[-1] - cum_rows) < _MIN_NODE_ROWS] = 0
    return float(gains.max()), int(gains.argmax())


def _evaluate_rule(
    rule: Rule, statistics: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, since a long chain of additions would overflow the query planner's stack."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
