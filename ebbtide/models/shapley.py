"""Exact SHAP values for tree ensembles (Lundberg, Erion and Lee, 2018), vectorized over a batch of users.

A tree's output is a sum over its leaves. Each feature on a leaf's path scales the leaf value: a known feature by 1 or
0, depending on whether the user satisfies its split conditions, and an unknown feature by the fraction of background
users who do. The Shapley value of such a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre
quadrature evaluates exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

from ebbtide.models.trees import Tree

# Feature index -> (mask of users satisfying all its splits on the path, fraction of background users who do).
_Path = dict[int, tuple[np.ndarray, float]]


def compute_shap_values(
    trees: Sequence[Tree], leaf_sizes: Sequence[np.ndarray], features: np.ndarray
) -> np.ndarray:
    """Return each feature's SHAP value for each user, in the same shape as ``features``.

    ``leaf_sizes`` holds the number of background users in each leaf, indexed by tree and node.
    """
    shap_values = np.zeros(features.shape)
    for tree, sizes in zip(trees, leaf_sizes):
        for leaf_value, path in _leaf_paths(tree, _node_sizes(tree, sizes), features):
            # Users differ only in which of the path's few conditions they satisfy, so compute once per bit pattern.
            patterns = sum(
                mask.astype(np.int64) << bit
                for bit, (mask, _) in enumerate(path.values())
            )
            if 2 ** len(path) <= len(patterns):
                distinct_patterns = np.arange(2 ** len(path))
            else:
                distinct_patterns, patterns = np.unique(patterns, return_inverse=True)
            known_factors = distinct_patterns[:, None] >> np.arange(len(path)) & 1
            shap_by_pattern = leaf_value * _product_shapley(
                known_factors, np.array([fraction for _, fraction in path.values()])
            )
            for feature_index, contributions in zip(path, shap_by_pattern.T):
                shap_values[feature_index] += contributions.take(patterns)
    return shap_values


def _node_sizes(tree: Tree, leaf_sizes: np.ndarray) -> np.ndarray:
    sizes = leaf_sizes.copy()
    for node in np.flatnonzero(~tree.is_leaf())[::-1]:
        sizes[node] = sizes[tree.left[node]] + sizes[tree.left[node] + 1]
    return sizes


def _leaf_paths(
    tree: Tree, sizes: np.ndarray, features: np.ndarray
) -> Iterator[tuple[float, _Path]]:
    stack: list[tuple[int, _Path]] = [(0, {})]
    while stack:
        node, path = stack.pop()
        left = int(tree.left[node])
        feature_index = int(tree.input[node])
        if left != node:
            right_mask = features[feature_index] > tree.threshold[node]
            mask, fraction = path.get(feature_index, (True, 1.0))
            for child, child_mask in ((left, ~right_mask), (left + 1, right_mask)):
                child_fraction = sizes[child] / sizes[node] if sizes[node] else 0.5
                stack.append(
                    (
                        child,
                        path
                        | {
                            feature_index: (
                                mask & child_mask,
                                fraction * child_fraction,
                            )
                        },
                    )
                )
        elif path:
            yield tree.value[node], path


def _product_shapley(
    known_factors: np.ndarray, unknown_factors: np.ndarray
) -> np.ndarray:
    """Compute each factor's Shapley value in a product, per row of ``known_factors``, against ``unknown_factors``."""
    points, weights = _quadrature(len(unknown_factors) // 2 + 1)
    interpolated = unknown_factors + points[:, None, None] * (
        known_factors - unknown_factors
    )
    leave_one_out = np.where(
        np.eye(len(unknown_factors), dtype=bool), 1.0, interpolated[:, :, None, :]
    ).prod(axis=3)
    return (known_factors - unknown_factors) * np.tensordot(
        weights, leave_one_out, axes=1
    )


@cache
def _quadrature(count: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(count)
    return (points + 1) / 2, weights / 2
