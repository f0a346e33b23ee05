"""Aggregate blocks of rows into gradient and Hessian sums per leaf, feature and code for the next level of a tree.

Derivatives are integer multiples of ``FIXED_POINT_UNIT``, so their sums are exact in any order. The (gradient, Hessian)
pair is always the last axis of an array.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from thresher.learner.blocks import Block
from thresher.learner.bundles import Bundle, bundle_features, cell_count, joint_codes
from thresher.learner.encoding import HASH_BITS
from thresher.learner.trees import Codes, Forest, sigmoid
from thresher.settings import LearnerSettings

# Precise enough for rare events, yet coarse enough to sum a trillion rows without overflowing 64 bits.
FIXED_POINT_UNIT = 2.0**-24
# Maximum cells in a feature bundle's joint histogram, so that it fits in the CPU cache.
BUNDLE_CELLS = 2**13


class LevelSpec(NamedTuple):
    """Specifies the aggregates needed to grow the next level of ``tree``.

    ``code_counts`` holds the features that get a dense histogram, and ``wide`` the rest. ``summed`` masks the leaves to
    aggregate: if a parent's histogram is known, only one child is aggregated and its sibling is derived by subtraction.
    """

    tree_no: int
    tree: Forest
    summed: np.ndarray
    code_counts: dict[int, int]
    wide: list[int]

    @property
    def shape(self) -> tuple[int, int, int]:
        """Histogram shape: one row per aggregated leaf, with a cell per feature code and a final cell for the leaf total."""
        return int(self.summed.sum()), sum(self.code_counts.values()) + 1, 2


class TreeRows(NamedTuple):
    """A block's rows with the sample mask, margins and class weights for one tree."""

    codes: Codes
    sampled: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    class_weights: np.ndarray

    @classmethod
    def of(
        cls,
        block: Block,
        codes: Codes,
        margins: np.ndarray,
        tree_idx: int,
        settings: LearnerSettings,
        mask_cache: dict | None = None,
    ) -> "TreeRows":
        """Subsample a block for one tree. ``mask_cache`` holds this block's sample masks for reuse by other models."""
        mask_cache = {} if mask_cache is None else mask_cache
        key = (settings.seed, tree_idx, settings.subsample)
        if key not in mask_cache:
            multiplier, offset = np.random.default_rng(
                [settings.seed, tree_idx]
            ).integers(2**32, size=2, dtype=np.uint32)
            hashes = block.draws * (multiplier | 1)
            hashes += offset
            mask_cache[key] = hashes <= int(settings.subsample * (2**32 - 1))
        return cls(
            codes,
            mask_cache[key],
            block.labels,
            margins,
            np.array([1, settings.scale_pos_weight]) / FIXED_POINT_UNIT,
        )

    def derivatives(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's negative gradient and Hessian packed into a complex number, so one addition sums both."""
        labels = self.labels.take(rows, mode="wrap")
        probabilities = sigmoid(self.margins.take(rows, mode="wrap"))
        neg_weight, pos_weight = self.class_weights
        weights = (
            neg_weight if neg_weight == pos_weight else self.class_weights.take(labels)
        )
        derivatives = np.empty(len(rows), complex)
        np.rint(weights * (labels - probabilities), out=derivatives.real)
        np.rint(weights * probabilities * (1 - probabilities), out=derivatives.imag)
        return derivatives

    def level_sums(
        self, level: LevelSpec, feature: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a wide feature's sparse histogram: the non-empty cells, as packed (leaf, code) keys, and their sums."""
        leaves = level.tree.leaves(0, self.codes).astype(np.int64)
        rows = np.flatnonzero(self.sampled)
        cells = leaves << HASH_BITS | self.codes[feature].astype(np.int64)
        return sum_by_cell(cells.take(rows), _to_int_pairs(self.derivatives(rows)))


class Histogram:
    """Accumulates the sums for ``level`` into ``totals``, block by block. Call :meth:`settle` to flush buffered sums.

    ``stored_bundles`` have precomputed joint codes in every block. They are used when they cover several of the level's
    features; the remaining features are bundled on the fly. ``max_bundle_cells`` caps the size of each joint histogram.
    """

    def __init__(
        self,
        level: LevelSpec,
        totals: np.ndarray,
        max_bundle_cells: int,
        stored_bundles: Sequence[Bundle] = (),
    ):
        self._level = level
        self._totals = totals
        self._largest_sum = 0.0
        unbundled, bundles = dict(level.code_counts), []
        for stored_idx, bundle in enumerate(stored_bundles):
            if (
                len(totals) * cell_count(bundle) <= max_bundle_cells
                and len(covered := bundle.keys() & unbundled.keys()) > 1
            ):
                bundles.append((stored_idx, bundle))
                for feature in covered:
                    del unbundled[feature]
        bundles += [
            (None, bundle)
            for bundle in bundle_features(
                unbundled, min(max_bundle_cells, BUNDLE_CELLS) // len(totals)
            )
        ]
        self._bundles = [
            (stored_idx, bundle, np.zeros(len(totals) * cell_count(bundle), complex))
            for stored_idx, bundle in bundles or [(None, {})]
        ]

    def add(self, block: TreeRows, stored_codes: Codes = ()) -> None:
        level, leaf_digits = self._level, []
        if len(level.summed) > 1:
            leaf_slots = level.tree.leaves(
                0, block.codes, np.where(level.summed, level.summed.cumsum(), 0)
            )
            rows = np.flatnonzero(block.sampled & (leaf_slots > 0))
            if len(self._totals) > 1:
                leaf_digits = [
                    (
                        leaf_slots.take(rows, mode="wrap").astype(np.uint16) - 1,
                        len(self._totals),
                    )
                ]
        else:
            rows = np.flatnonzero(block.sampled)
        # Flush before losing precision: float64 represents integers exactly only up to 2 ** 53.
        if (
            self._largest_sum + (max_increment := len(rows) * block.class_weights.max())
            > 2**53
        ):
            self.settle()
        self._largest_sum += max_increment
        derivatives = block.derivatives(rows)
        for stored_idx, bundle, cells in self._bundles:
            if stored_idx is None:
                digits = [
                    (block.codes[feature].take(rows, mode="wrap"), count)
                    for feature, count in bundle.items()
                ]
            else:
                digits = [
                    (
                        stored_codes[stored_idx].take(rows, mode="wrap"),
                        cell_count(bundle),
                    )
                ]
            cell_indices = (
                joint_codes(leaf_digits + digits)
                if leaf_digits or digits
                else np.zeros_like(rows)
            )
            np.add.at(cells, cell_indices.astype(np.intp), derivatives)

    def settle(self) -> None:
        code_counts = self._level.code_counts
        num_leaves = len(self._totals)
        marginals = {}
        for _, bundle, cells in self._bundles:
            joint = cells.reshape(num_leaves, -1)
            features = list(bundle)
            for feature in features[:-1]:
                joint = joint.reshape(num_leaves, bundle[feature], -1)
                marginals[feature], joint = joint.sum(axis=2), joint.sum(axis=1)
            marginals |= dict.fromkeys(features[-1:], joint)
        parts = [*map(marginals.get, code_counts), joint.sum(axis=1, keepdims=True)]
        self._totals += _to_int_pairs(np.concatenate(parts, axis=1)).reshape(
            self._totals.shape
        )
        for *_, cells in self._bundles:
            cells.fill(0)
        self._largest_sum = 0.0


def sum_by_cell(cells: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(cells)
    group_starts = np.flatnonzero(np.diff(cells.take(order), prepend=-1))
    return cells.take(order[group_starts]), np.add.reduceat(
        sums.take(order, axis=0), group_starts
    )


def _to_int_pairs(sums: np.ndarray) -> np.ndarray:
    return sums.view(float).astype(np.int64).reshape(-1, 2)
