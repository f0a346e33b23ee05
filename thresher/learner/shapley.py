"""Exact Shapley (SHAP) values for a forest's log-odds (Lundberg et al., 2020).

A split on an absent feature averages its branches, weighted by training row count. Each leaf value is therefore
weighted by a product with one factor per feature on its path: an indicator of whether the row follows the path if the
feature is present, or the fraction of training rows that do if it is absent. The Shapley values of such a product are
the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature evaluates exactly.
"""

from collections import defaultdict

import numpy as np

from thresher.learner.trees import Codes, Forest

# Six quadrature points on (0, 1) are exact up to degree eleven, which covers the maximum tree depth.
_POINTS, _WEIGHTS = (np.polynomial.legendre.leggauss(6) + np.array([[1], [0]])) / 2
# Number of (leaf, decision pattern) pairs per batch. A pattern is the left/right decisions at the leaf's ancestors.
CASES_PER_BATCH = 2**12
# A row's split decisions at this many nodes fit into one byte.
NODES_PER_LOOKUP = 8


def expected_margin(trees: Forest, leaf_counts: np.ndarray) -> float:
    """Return the base value (log-odds with all features absent), given the training row count of each leaf."""
    return float(
        (trees.leaf_value * leaf_counts / leaf_counts.sum(axis=1, keepdims=True)).sum()
    )


def contributions(
    trees: Forest, leaf_counts: np.ndarray, codes: Codes, row_count: int
) -> np.ndarray:
    """Return Shapley values of shape (features, rows). A column's sum plus :func:`expected_margin` is its log-odds.

    A leaf's contribution depends only on the row's split decisions at the leaf's ancestors. The leaves of a shallow
    subtree have few distinct ancestors, so one lookup per feature covers all of them.
    """
    depth = trees.leaves_per_tree.bit_length() - 1
    # With 1-based node indices, a leaf's ancestors are the binary prefixes of its index.
    paths = (np.arange(2**depth)[:, None] + 2**depth) >> np.arange(depth, -1, -1)
    ancestors = paths[:, :-1] - 1
    leaves_per_batch = min(2**depth, max(2, CASES_PER_BATCH >> depth))
    subtree_height = max(
        h
        for h in range(1, depth + 1)
        if h == 1 or depth - h + 2**h - 1 <= NODES_PER_LOOKUP
    )
    pairs_per_subtree = min(2**subtree_height, leaves_per_batch) // 2
    # For each sibling pair, map the decision pattern at all of the subtree's ancestors to the pattern at its own.
    unique_nodes, inverse = np.unique(
        ancestors[: 2 * pairs_per_subtree : 2], return_inverse=True
    )
    all_patterns = np.indices([2] * len(unique_nodes), np.uint8).reshape(
        len(unique_nodes), -1
    )
    pair_patterns = [
        _as_number(all_patterns[node_indices])
        for node_indices in inverse.reshape(pairs_per_subtree, depth)
    ]

    shap_values = np.zeros((len(codes), row_count))
    for tree_idx in range(trees.tree_count):
        cover = np.bincount(paths.reshape(-1), leaf_counts[tree_idx].repeat(depth + 1))[
            paths
        ]
        fractions = cover[:, 1:] / np.maximum(cover[:, :-1], 1)
        features = trees.feature[tree_idx][ancestors]
        # An empty leaf contributes nothing, but its cover fraction of 0 would cause a division by zero.
        fractions[trees.leaf_value[tree_idx] == 0] = 1
        decisions = trees.turns(tree_idx, codes).view(np.uint8)
        for leaves in np.arange(2**depth).reshape(-1, leaves_per_batch):
            values = trees.leaf_value[tree_idx, leaves, None, None] * _path_values(
                leaves, features[leaves], fractions[leaves]
            )
            pairs = (values[::2] + values[1::2]).reshape(
                -1, pairs_per_subtree, *values.shape[1:]
            )
            for left_leaves, subtree in zip(
                leaves[::2].reshape(-1, pairs_per_subtree), pairs
            ):
                lookup_tables = defaultdict(float)
                for leaf, pair, patterns, nonzero in zip(
                    left_leaves, subtree, pair_patterns, subtree.any(axis=2)
                ):
                    for feature, contribution in zip(
                        features[leaf, nonzero].tolist(),
                        pair[nonzero].take(patterns, axis=1),
                    ):
                        lookup_tables[feature] += contribution
                if lookup_tables:
                    patterns = _as_number(decisions[np.unique(ancestors[left_leaves])])
                    for feature, lookup_table in lookup_tables.items():
                        shap_values[feature] += lookup_table.take(patterns, mode="wrap")
    return shap_values


def _as_number(bits: np.ndarray) -> np.ndarray:
    """Pack each column of bits into an integer, most significant bit first."""
    packed = bits[0].astype(np.min_scalar_type(2 ** len(bits) - 1))
    for bit in bits[1:]:
        packed += packed + bit
    return packed.astype(np.intp)


def _path_values(
    leaves: np.ndarray, features: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Return Shapley values for leaves of value 1, indexed by leaf, split on its path and packed decision pattern.

    If a feature appears more than once on a path, its whole value is assigned to its first split.
    """
    depth = features.shape[1]
    same_feature = features[:, :, None] == features[:, None, :]
    feature_splits = (
        same_feature & (same_feature.argmax(axis=2) == np.arange(depth))[:, :, None]
    )
    masks = (feature_splits << np.arange(depth)[::-1]).sum(axis=2, keepdims=True)
    absent_weight = np.where(feature_splits, cover_fractions[:, None], 1).prod(
        axis=2, keepdims=True
    )
    delta = ((np.arange(2**depth) ^ leaves[:, None, None]) & masks == 0) - absent_weight
    factors = absent_weight + _POINTS[:, None, None, None] * delta
    return delta * np.einsum(
        "p,p...", _WEIGHTS, factors.prod(axis=2, keepdims=True) / factors
    )
