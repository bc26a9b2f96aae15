"""A tree-structured conditional random field, with exact sum-product inference vectorised over a forest.

Each node takes one of a small number of states. The log potential between parent and child states is linear in the
child's features: ``weights[feature, parent state, child state]``. Roots have a virtual parent fixed in state 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import lengths_to_offsets, run_offsets
from tallyworks.llm.descent import minimise_adam

_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3


class Forest(NamedTuple):
    """The nodes of any number of trees. A root has depth 0 and parent -1."""

    parents: np.ndarray
    depths: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, trees: Sequence[Forest]) -> Forest:
        """Concatenate trees into one forest, preserving their order."""
        offsets = lengths_to_offsets([len(tree.parents) for tree in trees])
        parents = [
            np.where(tree.parents < 0, -1, tree.parents + offset)
            for tree, offset in zip(trees, offsets)
        ]
        depths = [tree.depths for tree in trees]
        features = [tree.features for tree in trees]
        return cls(
            np.concatenate(parents), np.concatenate(depths), np.concatenate(features)
        )


def edge_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise marginals given all features of the tree, indexed by ``[node, parent state, state]``."""
    depth_order = np.argsort(forest.depths, kind="stable")
    levels = np.split(depth_order, run_offsets(forest.depths[depth_order])[1:-1])
    beliefs = np.tensordot(forest.features, weights, 1)

    # Upward pass: marginalise out each node's subtree to get P(state | parent state).
    log_messages = np.zeros((len(beliefs) + 1, weights.shape[1]))
    for nodes in reversed(levels):
        logits = beliefs[nodes] + log_messages[nodes, None, :]
        max_logit = logits.max(axis=2, keepdims=True)
        exp_logits = np.exp(logits - max_logit)
        sum_exp = exp_logits.sum(axis=2, keepdims=True)
        beliefs[nodes] = exp_logits / sum_exp
        np.add.at(
            log_messages, forest.parents[nodes], (max_logit + np.log(sum_exp))[..., 0]
        )

    # Downward pass: multiply each conditional by the parent's marginal. The last row is the roots' virtual parent.
    marginals = np.zeros_like(log_messages)
    marginals[-1, 0] = 1
    for nodes in levels:
        beliefs[nodes] *= marginals[forest.parents[nodes], :, None]
        marginals[nodes] = beliefs[nodes].sum(axis=1)
    return beliefs


def nll_gradient(forest: Forest, states: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the gradient of the negative log-likelihood of ``states``: expected minus observed feature counts."""
    residuals = edge_marginals(forest, weights)
    residuals[np.arange(len(states)), np.append(states, 0)[forest.parents], states] -= 1
    return np.tensordot(forest.features.T, residuals, 1)


def fit(
    forest: Forest, states: np.ndarray, prior: np.ndarray, precision: np.ndarray | float
) -> np.ndarray:
    """Fit MAP weights to the labelled ``states``, using a Gaussian prior with mean ``prior``."""

    def compute_gradient(parameters: list[np.ndarray]) -> list[np.ndarray]:
        return [
            nll_gradient(forest, states, parameters[0])
            + precision * (parameters[0] - prior)
        ]

    return minimise_adam(compute_gradient, [prior], _TRAINING_STEPS, _LEARNING_RATE)[0]
