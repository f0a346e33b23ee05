"""Complete binary decision trees over encoded features."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# One array of codes per feature, each with the smallest unsigned dtype that fits the feature.
Codes = Sequence[np.ndarray]

# Sentinel ``high`` value for a node that does not split.
ALL_CODES = 2**62


class Forest(NamedTuple):
    """Trees of equal depth. Each array has a row per tree, and a column per internal node (breadth-first) or per leaf.

    An input row goes left if its code for ``feature`` is between ``low`` and ``high``, inclusive. This representation
    covers threshold splits with missing values on either side, one-vs-rest splits, and nodes that do not split.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    gain: np.ndarray
    leaf_value: np.ndarray

    @classmethod
    def blank(cls, num_trees: int, depth: int) -> "Forest":
        nodes = np.zeros((num_trees, 2**depth - 1), int)
        return cls(
            nodes, nodes, nodes, nodes.astype(float), np.zeros((num_trees, 2**depth))
        )

    @classmethod
    def joined(cls, forests: Sequence["Forest"]) -> "Forest":
        return cls(*map(np.concatenate, zip(*forests)))

    @property
    def tree_count(self) -> int:
        return len(self.feature)

    @property
    def leaves_per_tree(self) -> int:
        return self.feature.shape[1] + 1

    def select(self, tree_indices: slice | np.ndarray) -> "Forest":
        return self._make(array[tree_indices] for array in self)

    def without_gains(self) -> "Forest":
        """Drop the gains, which scoring does not need. This roughly halves the compressed size."""
        return self._replace(gain=self.gain[:, :0])

    def turns(self, tree_idx: int, codes: Codes) -> np.ndarray:
        """Return one tree's split decisions as a boolean array of shape (internal nodes, rows). True means right."""
        goes_right = np.zeros((self.feature.shape[1], len(codes[0])), bool)
        for node, (feature, low, high) in enumerate(
            zip(*(array[tree_idx].tolist() for array in self[:3]))
        ):
            if high != ALL_CODES:
                # Unsigned codes below the range wrap around to above it, so one comparison checks both bounds.
                np.greater(
                    codes[feature] - low if low else codes[feature],
                    high - low,
                    out=goes_right[node],
                )
        return goes_right

    def leaves(
        self, tree_idx: int, codes: Codes, leaf_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each row's leaf index in one tree, or its entry in ``leaf_ids`` (values at most the leaf count).

        All nodes are evaluated for all rows and the decisions are reduced bottom-up. These vectorized byte operations
        are faster than traversing the tree row by row.
        """
        return self._folded(self.turns(tree_idx, codes), leaf_ids)

    def margins(
        self, codes: Codes, base_margin: np.ndarray | float = 0.0
    ) -> np.ndarray:
        """Return ``base_margin`` plus the log-odds summed over all trees, for each row."""
        total = base_margin
        for tree_idx, values in enumerate(self.leaf_value):
            tree_margins = values.take(self.leaves(tree_idx, codes), mode="wrap")
            total = np.add(total, tree_margins, out=tree_margins)
        return total

    def swap_effects(
        self, codes: Codes, replacement_codes: Codes
    ) -> dict[int, np.ndarray]:
        """Return, per split feature, each row's change in log-odds when only that feature uses ``replacement_codes``.

        Each node is evaluated once per set of codes, regardless of how many features its tree uses.
        """
        effects = defaultdict(lambda: np.zeros(len(codes[0])))
        for tree_idx, values in enumerate(self.leaf_value):
            original = self.turns(tree_idx, codes)
            swapped = self.turns(tree_idx, replacement_codes)
            decisions = original.copy()
            baseline = values.take(self._folded(original))
            for feature in set(
                self.feature[tree_idx, self.high[tree_idx] != ALL_CODES].tolist()
            ):
                nodes = np.flatnonzero(self.feature[tree_idx] == feature)
                decisions[nodes] = swapped[nodes]
                effects[feature] += (
                    values.take(self._folded(decisions), mode="wrap") - baseline
                )
                decisions[nodes] = original[nodes]
        return dict(effects)

    def _folded(
        self, decisions: np.ndarray, leaf_ids: np.ndarray | None = None
    ) -> np.ndarray:
        goes_right = decisions.view(np.uint8)
        leaf_ids = np.arange(self.leaves_per_tree) if leaf_ids is None else leaf_ids
        leaf = leaf_ids.astype(np.min_scalar_type(self.leaves_per_tree))[:, None]
        while len(leaf) > 1:
            leaf = leaf[::2] + goes_right[len(leaf) // 2 - 1 : len(leaf) - 1] * (
                leaf[1::2] - leaf[::2]
            )
        return np.broadcast_to(leaf[0], decisions.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
