"""A conditional random field with a binary label on every node of a forest.

A node's unary potential is linear in its features. When a parent and child have the same label,
they add a pairwise *coupling* that depends on the edge type. On trees, one upward and one downward
sum-product pass give exact marginals. Messages are log odds and are vectorized per depth level.
"""

from dataclasses import dataclass

import numpy as np

# Rprop: a weight's step size grows while its gradient keeps its sign and shrinks when it flips.
_FIRST_STEP = 0.1
_LARGEST_STEP = 1.0
_GROWTH = 1.2
_SHRINKAGE = 0.5


class Forest:
    """A forest with nodes indexed contiguously per tree, root first. A root's parent is -1."""

    def __init__(self, parent: np.ndarray, depth: np.ndarray):
        self.parent = parent
        self.tree = np.cumsum(parent < 0) - 1
        nodes_by_depth = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        self.roots, *self.levels = nodes_by_depth

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is set in ``mask``."""
        in_subtree = mask.astype(bool)
        for level in self.levels:
            in_subtree[level] |= in_subtree[self.parent[level]]
        return in_subtree

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self set in ``mask``, defaulting to its root."""
        ancestors = np.arange(len(mask))
        for level in self.levels:
            ancestors[level] = np.where(
                mask[level], level, ancestors[self.parent[level]]
            )
        return ancestors

    def tree_max(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value in each node's tree."""
        return np.maximum.reduceat(values, self.roots)[self.tree]


@dataclass(frozen=True)
class TreeCrf:
    """Tree CRF with one weight per node feature and one coupling per edge type."""

    weights: np.ndarray
    couplings: np.ndarray

    def marginals(
        self, forest: Forest, features: np.ndarray, edge_types: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``P(label == 1)`` and ``P(label == parent's label)`` for each node."""
        coupling = self.couplings[edge_types]
        upward = features @ self.weights
        messages = np.zeros(len(upward))
        for level in reversed(forest.levels):
            messages[level] = _message(upward[level], coupling[level])
            np.add.at(upward, forest.parent[level], messages[level])

        belief = upward.copy()
        agreement = np.zeros(len(upward))
        for level in forest.levels:
            parent_logit = belief[forest.parent[level]] - messages[level]
            child_logit = upward[level]
            belief[level] += _message(parent_logit, coupling[level])
            log_agree = np.logaddexp(0, parent_logit + child_logit)
            log_disagree = np.logaddexp(parent_logit, child_logit)
            agreement[level] = coupling[level] + log_agree - log_disagree
        return _sigmoid(belief), _sigmoid(agreement)


def fit_tree_crf(
    forest: Forest,
    features: np.ndarray,
    edge_types: np.ndarray,
    labels: np.ndarray,
    n_edge_types: int,
    iterations: int = 80,
    penalty: float = 1.0,
) -> TreeCrf:
    """Maximise the log-likelihood of boolean ``labels`` with L2 term ``penalty * ||w||^2 / 2``."""
    children = np.flatnonzero(forest.parent >= 0)
    matches_parent = labels[children] == labels[forest.parent[children]]
    params = np.zeros(features.shape[1] + n_edge_types)
    step_sizes = np.full(len(params), _FIRST_STEP)
    direction = np.zeros(len(params))
    model = TreeCrf(*np.split(params, [features.shape[1]]))
    for _ in range(iterations):
        node_probs, agreement = model.marginals(forest, features, edge_types)
        edge_gradient = np.bincount(
            edge_types[children], matches_parent - agreement[children], n_edge_types
        )
        gradient = (
            np.append((labels - node_probs) @ features, edge_gradient)
            - penalty * params
        )
        alignment = direction * gradient
        step_sizes *= np.select(
            [alignment > 0, alignment < 0], [_GROWTH, _SHRINKAGE], 1
        )
        step_sizes = np.minimum(step_sizes, _LARGEST_STEP)
        direction = np.sign(gradient) * (alignment >= 0)
        params = params + direction * step_sizes
        model = TreeCrf(*np.split(params, [features.shape[1]]))
    return model


def _message(log_odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return a node's log-odds message to a neighbour, marginalising over its own label."""
    return np.logaddexp(0, log_odds + coupling) - np.logaddexp(log_odds, coupling)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
