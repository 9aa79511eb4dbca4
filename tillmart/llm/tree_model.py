"""A tree-structured conditional random field (CRF), with exact inference by sum-product message passing.

Inference is vectorized across trees: each step processes all nodes at the same depth.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from tillmart.llm.arrays import find_run_boundaries

LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.05


class Forest:
    """A collection of trees, defined by each node's parent and depth. A root is its own parent."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        by_depth = np.argsort(depths, kind="stable")
        self.parents = parents
        self.roots, *self.levels = np.split(
            by_depth, find_run_boundaries(depths[by_depth])[1:-1]
        )

    def sum_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its descendants."""
        totals = values.astype(float)
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals

    def sum_down(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node and its ancestors."""
        totals = values.astype(float)
        for nodes in self.levels:
            totals[nodes] += totals[self.parents[nodes]]
        return totals

    def marginals(
        self, node_scores: np.ndarray, edge_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute marginals P[node, state] and P[node, parent state, state] from log potentials of the same shapes."""
        inside = node_scores.copy()
        messages = np.zeros_like(node_scores)
        for nodes in reversed(self.levels):
            messages[nodes] = np.logaddexp.reduce(
                edge_scores[nodes] + inside[nodes, None, :], axis=2
            )
            np.add.at(inside, self.parents[nodes], messages[nodes])
        beliefs = np.zeros_like(node_scores)
        joint = np.zeros_like(edge_scores)
        beliefs[self.roots] = np.exp(
            inside[self.roots]
            - np.logaddexp.reduce(inside[self.roots], 1, keepdims=True)
        )
        for nodes in self.levels:
            conditional = np.exp(
                edge_scores[nodes] + inside[nodes, None, :] - messages[nodes, :, None]
            )
            joint[nodes] = beliefs[self.parents[nodes], :, None] * conditional
            beliefs[nodes] = joint[nodes].sum(axis=1)
        return beliefs, joint


@dataclass(frozen=True)
class NodeFeatures:
    """Model inputs for each node: its feature indices and the type of the edge to its parent."""

    forest: Forest
    features: np.ndarray
    edge_kinds: np.ndarray


@dataclass(frozen=True)
class TreeModel:
    """A tree CRF with log potentials indexed by [feature, state] and [edge type, parent state, state]."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, inputs: NodeFeatures) -> tuple[np.ndarray, np.ndarray]:
        node_scores = sum(self.node_weights[feature] for feature in inputs.features)
        return inputs.forest.marginals(
            node_scores, self.edge_weights[inputs.edge_kinds]
        )

    def gradient(
        self, inputs: NodeFeatures, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the log-likelihood of ``states``: observed minus expected counts."""
        beliefs, joint = self.marginals(inputs)
        nodes = np.arange(len(states))
        beliefs[nodes, states] -= 1
        joint[nodes, states[inputs.forest.parents], states] -= 1
        joint[inputs.forest.roots] = 0
        node_grad = np.zeros_like(self.node_weights)
        edge_grad = np.zeros_like(self.edge_weights)
        for state, residual in enumerate(beliefs.T):
            residual = np.tile(residual, len(inputs.features))
            node_grad[:, state] -= np.bincount(
                inputs.features.ravel(), residual, len(node_grad)
            )
        np.subtract.at(edge_grad, inputs.edge_kinds, joint)
        return node_grad, edge_grad

    def fitted(
        self, batches: Sequence[tuple[NodeFeatures, np.ndarray]], steps: int
    ) -> TreeModel:
        """Return a copy trained for ``steps`` RMSProp steps on the regularized likelihood, cycling over ``batches``."""
        weights = [self.node_weights.copy(), self.edge_weights.copy()]
        mean_squares = [np.ones_like(param) for param in weights]
        for step, (inputs, states) in enumerate(islice(cycle(batches), steps)):
            grads = TreeModel(*weights).gradient(inputs, states)
            for param, mean_square, grad in zip(
                weights, mean_squares, grads, strict=True
            ):
                grad -= WEIGHT_DECAY * param
                mean_square += 0.1 * (grad**2 - mean_square)
                param += (
                    LEARNING_RATE
                    * (1 - step / steps)
                    * grad
                    / np.sqrt(mean_square + 1e-8)
                )
        return TreeModel(*weights)
