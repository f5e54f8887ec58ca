"""Token-combination prefix filtering (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016) for a Jaccard threshold.

A set of n tokens shares all but at most d of them with any similar set, where d is given by ``max_missing_tokens``.
With tokens sorted by ascending frequency, two similar sets therefore share one of their first d + 1 tokens. Frequent
tokens have poor selectivity, so tokens are split into frequency classes, and class k is indexed by combinations of
k tokens. Sharing no combination from a group of m such tokens guarantees only m - k + 1 mismatches, so the prefix is
extended until it guarantees d + 1.

Each class is hashed into roughly d groups, which keeps the number of combinations linear in the prefix length.
Both sets must use the same group count, so it is derived from the bit length of the smaller set's size.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np

# Tokens with a document frequency up to 16 are indexed individually, up to 256 in pairs, and the rest in triples.
CLASS_LIMITS = (16, 256)


def max_missing_tokens(
    sizes: np.ndarray | int, threshold: Fraction
) -> np.ndarray | int:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    threshold: Fraction,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
) -> list[int]:
    """Return index keys for a set of token hashes in ascending order. Any two similar sets share at least one key."""
    size = len(tokens)
    order = np.argsort(frequencies, kind="stable")
    # Number of prefix tokens that add no guaranteed mismatch, assuming one group per class.
    overhead = sum(range(len(class_limits) + 1))
    signatures: set[int] = set()
    for level in range(math.ceil(size * threshold).bit_length(), size.bit_length() + 1):
        n_groups = _groups_per_class(1 << level - 1, threshold, overhead)
        required_mismatches = max_missing_tokens(size, threshold) + 1
        prefix_indices = order[: required_mismatches + n_groups * overhead]
        ranked_tokens = zip(
            tokens[prefix_indices].tolist(), frequencies[prefix_indices].tolist()
        )
        level_signatures = _combination_signatures(
            ranked_tokens,
            required_mismatches,
            max(n_groups, 1),
            class_limits if n_groups else (),
        )
        signatures.update(signature ^ level for signature in level_signatures)
    return sorted(signatures)


def _groups_per_class(size: int, threshold: Fraction, overhead: int) -> int:
    """Return the group count, or 0 (single tokens only) if the size or threshold is too low to extend the prefix."""
    target_groups = max_missing_tokens(size, threshold) + 1
    n_groups = min(target_groups, (size - target_groups) // max(overhead, 1))
    return n_groups if 2 * n_groups >= target_groups else 0


def _combination_signatures(
    ranked_tokens: Iterator[tuple[int, int]],
    required_mismatches: int,
    n_groups: int,
    class_limits: tuple[int, ...],
) -> Iterator[int]:
    tokens_by_group: dict[tuple[int, int], list[int]] = defaultdict(list)
    for token, frequency in ranked_tokens:
        class_index = bisect_left(class_limits, frequency)
        group_tokens = tokens_by_group[class_index, token % n_groups]
        if frequency > 1:
            yield from (
                reduce(xor, combination, token)
                for combination in combinations(group_tokens, class_index)
            )
        required_mismatches -= len(group_tokens) >= class_index
        if not required_mismatches:
            return
        group_tokens.append(token)
