"""A tree-structured conditional random field with binary labels and exact sum-product inference."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallystar.llm.arrays import group_slices


@dataclass(frozen=True)
class Forest:
    """A batch of trees in flat arrays. ``features`` has one row of feature indices per node."""

    parents: np.ndarray
    depths: np.ndarray
    roles: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        order = np.argsort(self.depths, kind="stable")
        return [order[level] for level in group_slices(self.depths[order])][1:]


@dataclass(frozen=True)
class TreeCrf:
    """A binary tree CRF parameterized by log-potentials.

    ``node_weights`` scores state 1 per feature. ``edge_weights`` is indexed by role, parent state
    and child state.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability of state 1 for each node."""
        return self._infer(forest)[0][:, 1]

    def fitted(
        self,
        forest: Forest,
        labels: np.ndarray,
        reg_param: float = 0.05,
        num_steps: int = 40,
    ) -> "TreeCrf":
        """Return a new model fitted to ``labels``, L2-regularized towards the current weights.

        Maximizes the mean log-likelihood per tree with Rprop: each weight has its own step size,
        which grows while its gradient keeps the same sign.
        """
        one_hot = np.eye(2)[labels]
        pairwise = one_hot[forest.parents, :, None] * one_hot[:, None]
        pairwise[forest.depths == 0] = 0
        observed = self._counts(forest, one_hot, pairwise)
        num_trees = np.count_nonzero(forest.depths == 0)
        model = self
        initial = np.append(self.node_weights, self.edge_weights)
        weights = initial
        step_sizes = np.full(len(initial), 0.1)
        prev_signs = np.zeros(len(initial))
        for _ in range(num_steps):
            expected = self._counts(forest, *model._infer(forest))
            signs = np.sign(
                (observed - expected) / num_trees - reg_param * (weights - initial)
            )
            step_sizes *= np.where(signs * prev_signs < 0, 0.5, 1.2)
            weights = weights + signs * step_sizes
            prev_signs = signs
            node_weights, edge_weights = np.split(weights, [len(self.node_weights)])
            model = TreeCrf(node_weights, edge_weights.reshape(self.edge_weights.shape))
        return model

    def _infer(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Compute the unary and pairwise (parent, child) marginals for each node."""
        log_beliefs = np.zeros((len(forest.parents), 2))
        log_beliefs[:, 1] = self.node_weights[forest.features].sum(axis=1)
        pairwise = np.zeros((len(log_beliefs), 2, 2))
        for level in reversed(forest.levels):
            scores = self.edge_weights[forest.roles[level]] + log_beliefs[level, None]
            messages = np.logaddexp(scores[..., 0], scores[..., 1])
            pairwise[level] = np.exp(scores - messages[..., None])
            for state in (0, 1):
                np.add.at(
                    log_beliefs[:, state], forest.parents[level], messages[:, state]
                )
        # After the upward pass, ``pairwise`` holds P(child | parent) and root beliefs are final.
        unary = np.exp(
            log_beliefs - np.logaddexp(log_beliefs[:, 0], log_beliefs[:, 1])[:, None]
        )
        for level in forest.levels:
            pairwise[level] *= unary[forest.parents[level], :, None]
            unary[level] = pairwise[level, 0] + pairwise[level, 1]
        return unary, pairwise

    def _counts(
        self, forest: Forest, unary: np.ndarray, pairwise: np.ndarray
    ) -> np.ndarray:
        positive_probs = np.repeat(unary[:, 1], forest.features.shape[1])
        edge_weight_indices = 4 * forest.roles[:, None] + np.arange(4)
        return np.append(
            np.bincount(
                forest.features.ravel(), positive_probs, len(self.node_weights)
            ),
            np.bincount(
                edge_weight_indices.ravel(), pairwise.ravel(), self.edge_weights.size
            ),
        )
