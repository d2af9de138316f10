"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence

import numpy as np

Weights = Mapping[tuple[Hashable, Hashable], int]


def _build_transition_matrix(nodes: Sequence[Hashable], weights: Weights) -> np.ndarray:
    node_index = {node: index for index, node in enumerate(nodes)}
    matrix = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        matrix[node_index[source], node_index[target]] = weight
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def dense_page_rank(nodes: Sequence[str], weights: Weights) -> dict[str, float]:
    """Compute PageRank on a dense transition matrix with a damping factor of 0.85."""
    damped = 0.85 * _build_transition_matrix(nodes, weights)
    transitions = damped + (1 - damped.sum(axis=1, keepdims=True)) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 512)[0].tolist()))


def absorption_probability(
    weights: Weights, start: Hashable, target: Hashable, without: Hashable | None = None
) -> float:
    """Return the probability that a random walk reaches `target` before entering `without`."""
    states = list({target, *(state for edge in weights for state in edge)})
    transitions = _build_transition_matrix(states, weights)
    if without is not None:
        transitions[states.index(without)] = 0
    fundamental_matrix = np.linalg.inv(np.eye(len(states)) - transitions)
    return float(fundamental_matrix[states.index(start), states.index(target)])


def area_under_roc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    return float(
        (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )
