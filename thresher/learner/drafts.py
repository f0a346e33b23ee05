"""Speculative tree growth: build several levels in one pass by predicting the tree's structure.

While one tree grows, the same passes build speculative *drafts* of the following trees, using margins that approximate
the unfinished trees before them. When a drafted tree becomes current, one pass aggregates all leaves of its draft using
the exact margins. This gives the exact histogram of every node down to the first mispredicted split. A draft therefore
only determines what is aggregated: the model is bit-identical to one trained with a pass per level.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from thresher.learner.encoding import FeatureCoding
from thresher.learner.growth import GrowingModel, child_sums, node_arrays
from thresher.learner.histograms import LevelSpec
from thresher.learner.trees import Forest
from thresher.settings import LearnerSettings

# Deeper drafts have too many splits for all of them to be predicted correctly.
MAX_SPECULATIVE_DEPTH = 4
# Passes and compute per tree with a lookahead of 0, 1 and 2 trees, relative to one pass per level.
RELATIVE_PASSES = np.array([1, 0.58, 0.48])
RELATIVE_WORK = np.array([1, 2.0, 2.7])
PASSES_PER_DECISION = 40


class Pace:
    """Tunes the lookahead, ``ahead``. Speculation trades extra compute for fewer jobs, so it helps when job overhead is high."""

    def __init__(self):
        self.ahead, self._times = 0, []

    def record(self, pass_seconds: float, overhead_seconds: float) -> None:
        """Record the duration of a pass and the portion of it that was fixed job overhead."""
        self._times.append((pass_seconds - overhead_seconds, overhead_seconds))
        if len(self._times) == PASSES_PER_DECISION:
            compute_times, overhead_times = np.transpose(self._times)
            baseline_compute = (
                compute_times.mean()
                * RELATIVE_PASSES[self.ahead]
                / RELATIVE_WORK[self.ahead]
            )
            # Use the lower quartile: slower jobs may have queued for cores, which speculation would only make worse.
            expected_cost = (
                RELATIVE_PASSES * np.quantile(overhead_times, 0.25)
                + RELATIVE_WORK * baseline_compute
            )
            self.ahead, self._times = int(expected_cost.argmin()), []


def can_be_drafted(codings: Sequence[FeatureCoding], settings: LearnerSettings) -> bool:
    return 1 < settings.max_depth <= MAX_SPECULATIVE_DEPTH and not any(
        coding.is_wide for coding in codings
    )


class _SpeculativeTree(NamedTuple):
    """A draft tree. ``level`` requests all leaves of the predicted structure; ``step`` is the expected margin update."""

    level: LevelSpec
    step: Forest


class SpeculativeModel(GrowingModel):
    """A model that drafts trees beyond the current one, with the lookahead chosen by ``tuner``."""

    def __init__(
        self, codings: Sequence[FeatureCoding], settings: LearnerSettings, tuner: Pace
    ):
        super().__init__(codings, settings)
        self._pace = tuner
        self._drafts = []
        self._nodes = None
        self._start_drafts()

    def wanted(self) -> list[tuple[LevelSpec, list[Forest]]]:
        levels = [
            self._drafts[0].level if self._has_guess else self.level,
            *(draft.level for draft in self._drafts[1:]),
        ]
        return [
            (level, [draft.step for draft in self._drafts[:i]])
            for i, level in enumerate(levels)
        ]

    def receive(self, summed: np.ndarray, *draft_histograms: np.ndarray) -> None:
        for i, node_histograms in enumerate(
            map(_node_histograms, draft_histograms), start=1
        ):
            self._revise(i, node_histograms)
        if self._has_guess:
            self._nodes = _node_histograms(summed)
            self._histograms = self._nodes[_leaf_slice(self.level.tree)]
        else:
            super().receive(summed)

    def grow(self, wide_splits: Sequence[np.ndarray] = ()) -> None:
        tree_idx = self.finished.tree_count
        if self._has_guess:
            best_splits = self._revise(0, self._nodes)
            while self.finished.tree_count == tree_idx and (
                leaves := _leaf_slice(self.level.tree)
            ).stop <= len(best_splits):
                self._histograms = self._nodes[leaves]
                self._deepen(best_splits[leaves])
        else:
            super().grow()
            if self.finished.tree_count == tree_idx:
                self._drafts[0] = _SpeculativeTree(
                    self.level, self.level.tree.without_gains()
                )
        if self.finished.tree_count > tree_idx:
            del self._drafts[0]
            self._start_drafts()

    @property
    def _has_guess(self) -> bool:
        """Whether the current tree's draft extends beyond the finalized levels, which it always starts with."""
        return (
            self._drafts[0].level.tree.leaves_per_tree > self.level.tree.leaves_per_tree
        )

    def _start_drafts(self) -> None:
        current_idx = self.finished.tree_count
        tree_indices = range(
            current_idx + len(self._drafts),
            min(current_idx + self._pace.ahead + 1, self.settings.ntrees),
        )
        self._drafts += [
            _SpeculativeTree(root, root.tree) for root in map(self._root, tree_indices)
        ]

    def _revise(self, draft_idx: int, node_histograms: np.ndarray) -> np.ndarray:
        """Update a draft with each node's best split. Return the splits preceding the first node below a changed split."""
        level = self._drafts[draft_idx].level
        best_splits = self._best_splits(level, node_histograms)
        arrays = node_arrays(best_splits)
        values = self._values(child_sums(best_splits, node_histograms[:, -1]))
        is_unchanged = np.all(
            [old == new[:, : old.size] for old, new in zip(level.tree[:3], arrays)],
            axis=(0, 1),
        )
        is_valid = np.ones(len(node_histograms), bool)
        for node in range(1, len(node_histograms)):
            parent, side = divmod(node - 1, 2)
            if not (is_valid[parent] and is_unchanged[parent]):
                is_valid[node], values[node] = False, values[parent, side]
        step = Forest(
            *arrays, values[_leaf_slice(level.tree)].reshape(1, -1)
        ).without_gains()
        num_leaves = min(step.leaves_per_tree, self.finished.leaves_per_tree // 2)
        structure = Forest(
            *(array[:, : num_leaves - 1] for array in step[:4]),
            np.zeros((1, num_leaves)),
        )
        self._drafts[draft_idx] = _SpeculativeTree(
            level._replace(tree=structure, summed=np.ones(num_leaves, bool)), step
        )
        return best_splits[np.logical_and.accumulate(is_valid)]


def _node_histograms(leaves: np.ndarray) -> np.ndarray:
    """Roll up the leaf histograms of a complete tree into histograms for all nodes, in breadth-first order."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(levels[-1][::2] + levels[-1][1::2])
    return np.concatenate(levels[::-1])


def _leaf_slice(tree: Forest) -> slice:
    """Return the slice that locates a tree's leaves among the breadth-first nodes of any deeper tree."""
    return slice(tree.leaves_per_tree - 1, 2 * tree.leaves_per_tree - 1)
