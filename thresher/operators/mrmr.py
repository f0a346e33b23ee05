"""Minimum-redundancy, maximum-relevance (mRMR) feature ranking (Peng, Long and Ding, 2005).

Each task builds a joint histogram of its rows for every feature pair. Spark sums the histograms, and only one entropy
value per pair is collected to the driver for greedy selection.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thresher.functions.batches import rebatch, to_feature_columns, to_feature_matrix
from thresher.functions.values import level_of
from thresher.operators.dictionary import Features
from thresher.operators.labels import Label
from thresher.operators.prepare import to_numerical_array
from thresher.operators.quantiles import with_decile_bins
from thresher.operators.screening import select_labelled_rows, count_classes_by_value
from thresher.operators.small import create_small_df
from thresher.sources.storage import materialize

CELLS_PER_BLOCK = 2**22
# Budget for the histogram cells a task holds in memory. Above it, the pairs are chunked and each chunk takes one scan.
CELLS_PER_SCAN = 2**24
# A categorical with more levels than this gets no dense histogram; its non-empty cells are emitted block by block.
LISTED_LEVELS = 1000


def rank_by_mrmr(df: DataFrame, features: Features, label: Label) -> DataFrame:
    """Rank features greedily by mutual information (MI) with the label minus mean MI with those already selected."""
    mutual_info = compute_mutual_information_matrix(df, features, label)
    relevance = mutual_info[:-1, -1]
    redundancy_sum = np.zeros(len(relevance))
    remaining = dict(enumerate(features.names))
    selected = []
    while remaining:
        redundancy = redundancy_sum / max(len(selected), 1)
        best_idx = min(
            remaining,
            key=lambda idx: (
                -round(float(relevance[idx] - redundancy[idx]), 9),
                remaining[idx],
            ),
        )
        selected.append(
            {
                "feature": remaining.pop(best_idx),
                "rank": len(selected) + 1,
                "relevance": relevance[best_idx],
                "redundancy": redundancy[best_idx],
            }
        )
        redundancy_sum += mutual_info[best_idx, :-1]
    return create_small_df(
        df.sparkSession,
        selected,
        "feature string, rank int, relevance double, redundancy double",
    )


def compute_mutual_information_matrix(
    df: DataFrame, features: Features, label: Label
) -> np.ndarray:
    """Compute pairwise mutual information in nats for ``features.names``, with the label as the last row and column.

    Numerical features are binned into exact deciles. Each categorical level is its own bin, as is null.
    """
    labelled = select_labelled_rows(df, label)
    edges = _compute_decile_edges(labelled, features)
    level_hashes = _listed_levels(labelled, [*features.categorical, "_label"])
    num_columns = len(features.names) + 1
    feature_arrays = labelled.select(
        to_numerical_array(labelled, features.numerical).alias("numbers"),
        _hash_levels(labelled, [*features.categorical, "_label"]).alias("levels"),
    )
    counter = JointBinCounter(edges, level_hashes)
    partial_counts = (
        feature_arrays.mapInArrow(
            partial(counter.count, pairs=pairs),
            "pair long, cells array<long>, counts array<long>",
        )
        for pairs in counter.shares_of_pairs()
    )
    pair_entropies = (
        reduce(DataFrame.union, partial_counts)
        .select("pair", F.inline(F.arrays_zip("cells", "counts")))
        .groupBy("pair", "cells")
        .agg(F.sum("counts").alias("n"))
        .groupBy("pair")
        .agg(
            F.expr(
                "IF(count(*) > 1, ln(sum(n)) - sum(n * ln(n)) / sum(n), 0) AS entropy"
            )
        )
        .toArrow()
    )
    joint_entropy = np.zeros((num_columns, num_columns))
    joint_entropy.flat[pair_entropies["pair"].to_numpy()] = pair_entropies[
        "entropy"
    ].to_numpy()
    marginal_entropy = joint_entropy.diagonal()
    mutual_info = (
        marginal_entropy[:, None]
        + marginal_entropy
        - np.maximum(joint_entropy, joint_entropy.T)
    )
    return np.clip(
        mutual_info, 0, np.minimum(marginal_entropy[:, None], marginal_entropy)
    )


class JointBinCounter:
    """Builds joint histograms for column pairs. Columns ``a`` <= ``b`` have the pair ID ``a * num_columns + b``."""

    def __init__(self, edges: list[list[float]], level_hashes: list[list[int] | None]):
        self._edges, self._listed = edges, level_hashes
        # A high-cardinality column has no level list, so it has size 0, as does every dense histogram that includes it.
        self._sizes = [len(bin_edges) + 1 for bin_edges in edges] + [
            len(levels or ()) for levels in level_hashes
        ]

    def shares_of_pairs(self) -> list[list[int]]:
        left_idx, right_idx = np.triu_indices(len(self._sizes))
        chunk_ids = (
            np.cumsum(np.take(self._sizes, left_idx) * np.take(self._sizes, right_idx))
            // CELLS_PER_SCAN
        )
        pairs = left_idx * len(self._sizes) + right_idx
        return [
            chunk.tolist()
            for chunk in np.split(pairs, np.flatnonzero(np.diff(chunk_ids)) + 1)
        ]

    def count(
        self, batches: Iterator[pa.RecordBatch], pairs: list[int]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the non-empty ``cells`` and their ``counts`` for each ``pair``, over all rows of one partition."""
        sizes = self._sizes
        pair_columns = {pair: divmod(pair, len(self._sizes)) for pair in pairs}
        histograms = {
            pair: np.zeros(sizes[a] * sizes[b], np.int64)
            for pair, (a, b) in pair_columns.items()
        }
        for block in rebatch(batches, CELLS_PER_BLOCK // len(sizes)):
            codes, sparse_counts = self._codes(block), {}
            for pair, (a, b) in pair_columns.items():
                if len(histograms[pair]):
                    histograms[pair] += np.bincount(
                        codes[a] * sizes[b] + codes[b], minlength=len(histograms[pair])
                    )
                else:
                    sparse_counts[pair] = np.unique(
                        2 * codes[a] + codes[b], return_counts=True
                    )
            yield _build_pair_batch(list(sparse_counts), list(sparse_counts.values()))
        yield _build_pair_batch(
            pairs,
            [(np.flatnonzero(hist), hist[hist > 0]) for hist in histograms.values()],
        )

    def _codes(self, block: pa.RecordBatch) -> list[np.ndarray]:
        """Return zero-based bin indices, with missing numbers last. High-cardinality columns keep their hashes."""
        decile_codes = [
            np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(
                self._edges, to_feature_matrix(block["numbers"])
            )
        ]
        levels_and_hashes = zip(
            self._listed,
            (values.to_numpy() for values in to_feature_columns(block["levels"])),
        )
        return decile_codes + [
            hashes if levels is None else np.searchsorted(levels, hashes)
            for levels, hashes in levels_and_hashes
        ]


def _compute_decile_edges(df: DataFrame, features: Features) -> list[list[float]]:
    """Return the maximum value of each non-empty decile bin (at most ten) per numerical feature."""
    counts = count_classes_by_value(df, features).selectExpr(
        "feature_no", "value", "positives + negatives AS n"
    )
    upper_edges = (
        with_decile_bins(counts, "n")
        .filter("bin IS NOT NULL")
        .groupBy("feature_no", "bin")
        .agg(F.max("value"))
    )
    edges: list[list[float]] = [[] for _ in features.numerical]
    for feature_no, _, upper_edge in sorted(upper_edges.collect()):
        edges[feature_no].append(upper_edge)
    return edges


def _hash_levels(df: DataFrame, names: Sequence[str]) -> Column:
    return F.array(*(F.xxhash64(level_of(df, name)) for name in names))


def _listed_levels(df: DataFrame, names: Sequence[str]) -> list[list[int] | None]:
    """Return each column's sorted level hashes, including null, or None if it has more than ``LISTED_LEVELS``."""
    levels = materialize(
        df.select(F.posexplode(_hash_levels(df, names)).alias("no", "hash")).distinct()
    )
    high_cardinality = [
        row.no
        for row in levels.groupBy("no")
        .count()
        .filter(F.col("count") > LISTED_LEVELS)
        .collect()
    ]
    hashes_by_column = dict(
        levels.filter(~F.col("no").isin(high_cardinality))
        .groupBy("no")
        .agg(F.collect_list("hash"))
        .collect()
    )
    return [
        None if idx in high_cardinality else sorted(hashes_by_column.get(idx, []))
        for idx in range(len(names))
    ]


def _build_pair_batch(
    pairs: Sequence[int], histograms: Sequence[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    cells, counts = (
        pa.array([hist[idx] for hist in histograms], pa.list_(pa.int64()))
        for idx in (0, 1)
    )
    return pa.record_batch(
        {"pair": pa.array(pairs, pa.int64()), "cells": cells, "counts": counts}
    )
