"""Decision trees stored as flat arrays for vectorized batch scoring.

Every Python worker that trains or scores imports this module, so it depends only on NumPy.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

if TYPE_CHECKING:
    import pyarrow as pa


class Node(NamedTuple):
    """A tree node. The root is number 1 and the children of n are 2n and 2n + 1. A leaf's ``input`` is None."""

    number: int
    input: int | None
    threshold: float
    value: float


class Tree(NamedTuple):
    """A binary tree where node i routes a row to ``left[i]`` if its feature is <= the threshold, else ``left[i] + 1``.

    A leaf's ``left`` points to itself and its threshold is infinite, so traversal can run ``depth`` vectorized
    steps for all rows.
    """

    input: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def leaf(cls, value: float = 0.0) -> Tree:
        return cls.from_nodes([Node(1, None, 0.0, value)])

    @classmethod
    def from_nodes(cls, nodes: Iterable[Node]) -> Tree:
        """Build a tree from its nodes, in any order."""
        nodes = sorted(nodes, key=lambda node: node.number)
        index_by_number = {node.number: index for index, node in enumerate(nodes)}
        split_numbers = [node.number for node in nodes if node.input is not None]
        missing = {
            1,
            *(2 * number + side for number in split_numbers for side in (0, 1)),
        } - index_by_number.keys()
        if missing:
            raise ValueError(f"A tree lacks its nodes {sorted(missing)}")
        return cls.from_lists(
            [node.input or 0 for node in nodes],
            [node.threshold for node in nodes],
            [
                index_by_number[node.number if node.input is None else 2 * node.number]
                for node in nodes
            ],
            [node.value for node in nodes],
            depth=nodes[-1].number.bit_length() - 1,
        )

    @classmethod
    def from_lists(
        cls, inputs: list, thresholds: list, lefts: list, values: list, depth: int
    ) -> Tree:
        left = np.array(lefts, np.int32)
        threshold = np.where(left == np.arange(len(left)), np.inf, thresholds)
        return cls(
            np.array(inputs, np.int32),
            threshold,
            left,
            np.array(values, np.float64),
            depth,
        )

    def to_lists(self) -> list:
        """Return the arguments for ``from_lists`` as JSON-serializable values."""
        thresholds = np.where(self.is_leaf(), 0.0, self.threshold)
        return [
            self.input.tolist(),
            thresholds.tolist(),
            self.left.tolist(),
            self.value.tolist(),
            self.depth,
        ]

    def cut_back(self, split_indices: set[int]) -> Tree:
        """Return a pruned tree that keeps only the splits at ``split_indices``."""
        inputs, thresholds, lefts, values, _ = self.to_lists()
        nodes, stack = [], [(0, 1)]
        while stack:
            index, number = stack.pop()
            nodes.append(
                Node(
                    number,
                    inputs[index] if index in split_indices else None,
                    thresholds[index],
                    values[index],
                )
            )
            if index in split_indices:
                stack += [
                    (lefts[index], 2 * number),
                    (lefts[index] + 1, 2 * number + 1),
                ]
        return Tree.from_nodes(nodes)

    def __reduce__(self) -> tuple:
        """Pickle the arrays as raw bytes, which is much faster; every training pass serializes hundreds of trees."""
        return _deserialize_tree, (
            *(array.tobytes() for array in self[:-1]),
            self.depth,
        )

    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def route(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each user. ``features`` has one contiguous row of values per feature."""
        rows = np.arange(features.shape[1])
        values = features.reshape(-1)
        feature_offsets = self.input.astype(np.intp) * len(rows)
        left = self.left.astype(np.intp)
        node = np.zeros_like(rows)
        for _ in range(self.depth):
            node = left.take(node) + (
                values.take(feature_offsets.take(node) + rows)
                > self.threshold.take(node)
            )
        return node

    def predict(self, features: np.ndarray) -> np.ndarray:
        return self.value[self.route(features)]


def to_feature_matrix(inputs: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists, one per user, to a contiguous matrix of shape (features, users)."""
    return np.ascontiguousarray(inputs.flatten().to_numpy().reshape(len(inputs), -1).T)


def _deserialize_tree(
    inputs: bytes, thresholds: bytes, lefts: bytes, values: bytes, depth: int
) -> Tree:
    read_ints = partial(np.frombuffer, dtype=np.int32)
    read_floats = partial(np.frombuffer, dtype=np.float64)
    return Tree(
        read_ints(inputs),
        read_floats(thresholds),
        read_ints(lefts),
        read_floats(values),
        depth,
    )
